"""Small listing tables built by the tests, with the awkward cases the service must keep."""

from __future__ import annotations

from carflow.sources.schema import LISTING_FIELDS

# (seq, id, brand, model, year, priceUsd, source_file): made-up listings covering
# repeated ids, case, zero and negative prices, ':' in names, 32-bit limits and
# non-ASCII text.
GOLDEN = [
    (0, "a1", "Audi", "A4", 2010, 9000, "f1"),
    (1, "a2", "Audi", "A4", 2010, 11000, "f1"),
    (2, "a3", "Audi", "A6", 2010, 15000, "f1"),
    (3, "a4", "Audi", "A4", 2012, 13000, "f1"),
    (4, "a1", "Audi", "A4", 2010, 8500, "f2"),
    (5, "a5", "audi", "A4", 2010, 0, "f2"),
    (6, "b1", "X:Y", "Z", 2000, 100, "f2"),
    (7, "b2", "X", "Y:Z", 2000, -5, "f2"),
    (8, "c1", "Big", "M", 2020, 2147483647, "f2"),
    (9, "c2", "Big", "M", 2020, 2147483647, "f2"),
    (10, "d1", "ЗАЗ", "", 1990, 9999999, "f2"),
    (11, "d2", "ЗАЗ", "", 1990, 1, "f2"),
]

FINAL_TOTAL_COST = {
    "Audi:2010": "4:43500.0",
    "Audi:2012": "1:13000.0",
    "Big:2020": "2:4.294967294E9",
    "X:2000": "1:-5.0",
    "X:Y:2000": "1:100.0",
    "audi:2010": "1:0.0",
    "ЗАЗ:1990": "2:1.0E7",
}

FINAL_MIN_MAX_COST = {
    "Audi:A4:2010": "3:28500.0:8500.0:11000.0",
    "Audi:A4:2012": "1:13000.0:13000.0:13000.0",
    "Audi:A6:2010": "1:15000.0:15000.0:15000.0",
    "Big:M:2020": "2:4.294967294E9:2.147483647E9:2.147483647E9",
    "X:Y:Z:2000": "2:95.0:-5.0:100.0",
    "audi:A4:2010": "1:0.0:0.0:0.0",
    "ЗАЗ::1990": "2:1.0E7:1.0:9999999.0",
}

RUNNING_TOTALS = ["1:9000.0", "2:20000.0", "3:35000.0", "1:13000.0", "4:43500.0", "1:0.0",
                  "1:100.0", "1:-5.0", "1:2.147483647E9", "2:4.294967294E9", "1:9999999.0", "2:1.0E7"]


def listing_row(seq, lid, brand, model, year, price, source_file, **overrides):
    row = {}
    for name, kind, nullable in LISTING_FIELDS:
        row[name] = None if nullable else ("x" if kind == "string" else 1)
    row.update(id=lid, brand=brand, model=model, year=year, priceUsd=price)
    row.update(overrides)
    return {"seq": seq, **row, "source_file": source_file}


def listings_frame(spark, rows=None):
    from carflow.sources.schema import LISTING_SCHEMA
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("seq", T.LongType())] + list(LISTING_SCHEMA.fields)
                          + [T.StructField("source_file", T.StringType())])
    data = [listing_row(*r) for r in (rows or GOLDEN)]
    return spark.createDataFrame([tuple(d[f.name] for f in schema.fields) for d in data], schema)


def write_tables(spark, folder, rows=None):
    """Write the golden listings as ``car_listings.parquet`` in ``folder``."""
    listings_frame(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/car_listings.parquet")
    return str(folder)
