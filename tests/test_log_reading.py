"""Each record of a log counts once: copies, redelivered records, restarts, late records."""

import datetime as dt

from carflow.operators.logs import combine_positions, reader_positions
from carflow.streaming import service

SCHEMA = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp"


def log_of(spark, offsets, hour=lambda k: k):
    """Made-up records at ``offsets`` of two partitions."""
    start = dt.datetime(2026, 1, 1)
    rows = [("T", p, k, b"k%d" % k, b"v", start + dt.timedelta(hours=hour(k))) for k in offsets for p in (0, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_positions_of_two_pieces_equal_those_of_the_whole(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [("r", "T", 0, offset, at + dt.timedelta(minutes=k)) for k, offset in enumerate([3, 5, 5, 4, 9])]
    rows += [("r", "T", 1, 7, at)]
    schema = "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp"
    whole = sorted(reader_positions(spark.createDataFrame(rows, schema)).collect())
    for cut in (1, 2, 3, 4, 5):
        first, second = (reader_positions(spark.createDataFrame(x, schema)) for x in (rows[:cut], rows[cut:]))
        assert sorted(combine_positions(first, second).select(*whole[0].__fields__).collect()) == whole
