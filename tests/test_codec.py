"""Listing messages: the JSON encoding round trip and the classification of bad records."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from carflow.functions.codec import decode_trusted, inspect_messages, listing_json
from carflow.sources.schema import FIELD_NAMES
from carflow.streaming.service import decoded, listing_messages
from tests.golden import listings_frame

# Made-up descriptions with characters that JSON must escape.
ODD_TEXTS = ['say "hi"', "back\\slash", "line\nbreak\ttab", "emoji 🚗", "кирилиця", "", "x" * 40000]


def test_round_trip_keeps_every_field(spark):
    df = listings_frame(spark)
    odd = df.limit(len(ODD_TEXTS)).withColumn("_i", F.monotonically_increasing_id())
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(ODD_TEXTS)], "_j long, t string")
    odd = (odd.withColumn("_j", F.row_number().over(Window.orderBy("_i")) - 1)
           .join(texts, "_j").withColumn("desc", F.col("t")).withColumn("title", F.col("t")).drop("t", "_i", "_j"))
    both = odd.select("seq", *FIELD_NAMES)
    back = both.select("seq", decode_trusted(listing_json()).alias("l")).select("seq", "l.*")
    assert sorted(back.collect()) == sorted(both.collect())


def test_decoding_parses_each_message_once(spark):
    listings = listings_frame(spark)
    found = decoded(listing_messages(listings).localCheckpoint())
    assert found._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert sorted(found.collect()) == sorted(listings.select("seq", *FIELD_NAMES).collect())


def _classify(spark, values):
    rows = [(i, None if v is None else v.encode("utf-8") if isinstance(v, str) else v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "offset long, value binary")
    return {r.offset: (r.reason, r.field) for r in inspect_messages(df).collect()}


def test_bad_records_get_the_first_reason(spark):
    good = listings_frame(spark).limit(1).select(listing_json().alias("v")).first().v
    no_year = good.replace('"year":2010,', "")
    price_text = good.replace('"priceUsd":9000', '"priceUsd":"9000"')
    null_brand = good.replace('"brand":"Audi"', '"brand":null')
    big_int = good.replace('"priceUsd":9000', '"priceUsd":2147483648')
    float_year = good.replace('"year":2010', '"year":2010.5')
    num_id = good.replace('"id":"a1"', '"id":1')
    extra = good[:-1] + ',"viewCount":3}'
    # Made-up broken messages: null, plain text, truncated JSON, an empty object, invalid UTF-8.
    out = _classify(spark, [good, None, "plain text", good[:30], "{}", no_year, price_text, null_brand,
                            big_int, float_year, num_id, extra, b"\xff\xfe{}"])
    assert out[0] == (None, None)
    assert out[1] == ("null_value", None)
    assert out[2] == ("not_json", None)
    assert out[3] == ("not_json", None)
    assert out[4] == ("missing_field", "id")
    assert out[5] == ("missing_field", "year")
    assert out[6] == ("wrong_type", "priceUsd")
    assert out[7] == ("null_required", "brand")
    assert out[8] == ("wrong_type", "priceUsd")
    assert out[9] == ("wrong_type", "year")
    assert out[10] == ("wrong_type", "id")
    assert out[11] == (None, None)
    assert out[12] == ("not_json", None)


def test_text_after_the_object_is_no_listing(spark):
    good = listings_frame(spark).limit(1).select(listing_json().alias("v")).first().v
    tails = [', "x": 1', ',"end":0}junk', ",0]junk", "}", "]", ",{}", " x", "," + good]
    found = _classify(spark, [good + " \n", *(good + tail for tail in tails)])
    assert found.pop(0) == (None, None)
    assert set(found.values()) == {("not_json", None)}
