"""The chunked running aggregate equals a plain running window, whatever the chunking."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from carflow.operators.prefix import Measure, running_aggregates


def test_running_aggregates_match_window(spark):
    rnd = random.Random(7)
    rows = [(i * 3 + rnd.randint(0, 2), rnd.choice(["hot"] * 6 + ["a", "b", "c"]),
             rnd.choice([None, rnd.randint(-50, 50)])) for i in range(400)]
    df = spark.createDataFrame(rows, "pos long, k string, v long")
    measures = [Measure("n", "count"), Measure("s", "sum", "v"), Measure("lo", "min", "v"),
                Measure("hi", "max", "v"), Measure("last", "last", "v")]
    for inclusive in (True, False):
        frame = Window.partitionBy("k").orderBy("pos").rowsBetween(
            Window.unboundedPreceding, Window.currentRow if inclusive else -1)
        want = df.select("pos", "k", "v",
                         F.count(F.lit(1)).over(frame).alias("n"), F.sum("v").over(frame).alias("s"),
                         F.min("v").over(frame).alias("lo"), F.max("v").over(frame).alias("hi"),
                         F.last("v", ignorenulls=True).over(frame).alias("last"))
        for chunks in (1, 3, 16):
            got = running_aggregates(df, ["k"], "pos", measures, inclusive=inclusive, chunks=chunks)
            assert sorted(got.collect()) == sorted(want.collect()), (inclusive, chunks)


def test_global_running_max(spark):
    df = spark.createDataFrame([(i, (i * 37) % 101) for i in range(300)], "pos long, v long")
    got = running_aggregates(df, [], "pos", [Measure("m", "max", "v")], inclusive=False, chunks=5)
    vals = {r.pos: r.m for r in got.collect()}
    best = None
    for i in range(300):
        assert vals[i] == best
        best = (i * 37) % 101 if best is None else max(best, (i * 37) % 101)
