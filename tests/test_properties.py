"""Properties over generated listings: the changelog ends at the aggregate, whatever the order."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from carflow.operators import prices
from tests.golden import listings_frame

# Made-up brand and model names, including ones whose joined texts collide.
NAMES = st.sampled_from(["A", "a", "A ", "X:Y", "X", "Y:Z", "Z", "ЗАЗ", ""])
ROWS = st.lists(st.tuples(NAMES, NAMES, st.integers(1990, 2026),
                          st.sampled_from([-5, 0, 1, 9999999, 10000000, 2147483647, 15000])),
                min_size=1, max_size=40)


@settings(max_examples=12, deadline=None)
@given(ROWS, st.randoms(use_true_random=False))
def test_last_changelog_value_is_the_final_aggregate(spark, rows, rnd):
    seqs = list(range(len(rows)))
    rnd.shuffle(seqs)
    data = [(seq, f"id{i}", brand, model, year, price, "f")
            for seq, (i, (brand, model, year, price)) in zip(seqs, enumerate(rows))]
    df = listings_frame(spark, data)
    for changelog, messages in ((prices.total_cost_changelog, prices.total_cost_messages),
                                (prices.min_max_cost_changelog, prices.min_max_cost_messages)):
        log = changelog(df, chunks=3)
        last = (log.withColumn("_r", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("seq"))))
                .filter("_r = 1").select("key", "value"))
        assert sorted(last.collect()) == sorted(messages(df).collect())
