"""Copies of records are dropped in any batch, and what is remembered follows gaps."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetpulse.sources.log import read_log, read_log_stream
from fleetpulse.streaming.events import append_to_parquet
from fleetpulse.streaming.seen import distinct_offsets, take_unseen
from tests.helpers import log_of, rows_of

NONE = np.zeros((2, 0), dtype=np.int64)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 40), max_size=20), max_size=6))
def test_ranges_remember_exactly_the_offsets_seen(batches):
    ranges, seen = NONE, set()
    for batch in batches:
        places, ranges = take_unseen(np.array(batch, dtype=np.int64), ranges)
        expected = [i for i, offset in enumerate(batch) if offset not in seen and offset not in batch[:i]]
        assert places.tolist() == expected
        seen |= set(batch)
        assert [o for first, last in ranges.T for o in range(first, last + 1)] == sorted(seen)
        assert all(ranges[0, 1:] > ranges[1, :-1] + 1)


def test_offsets_without_gaps_make_one_range():
    ranges = NONE
    for start in (2000, 0, 1000, 500):  # batches out of order, some overlapping
        _, ranges = take_unseen(np.arange(start, start + 1000), ranges)
    assert ranges.tolist() == [[0], [2999]]


def test_a_stream_keeps_each_record_once_and_unchanged(spark, scratch):
    # Made-up records: null and empty keys and values, microseconds, several blocks.
    rows = [(k, v, p, o, f"2026-03-29T01:30:00.{o:06d}Z") for o in range(9) for p, k, v in ((0, None, ""), (1, "", None), (5, "ä", '{"did":"1"}'))]
    for part in (rows[9:], rows[:18], rows, rows[:3] * 50):
        written = log_of(spark, part).withColumnRenamed("record_ts", "timestamp").coalesce(1)
        written.write.mode("append").parquet(f"{scratch}/in")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")  # the clock skips this hour
    try:
        stream = distinct_offsets(read_log_stream(spark, f"{scratch}/in", 1), block_offsets=4)
        query = append_to_parquet(stream, f"{scratch}/out", f"{scratch}/ck")
        query.awaitTermination()
        found = spark.read.parquet(f"{scratch}/out")
        assert found.columns == read_log(spark, f"{scratch}/in").columns
        assert rows_of(found.withColumn("record_ts", F.unix_micros("record_ts"))) == rows_of(
            log_of(spark, rows).withColumn("record_ts", F.unix_micros("record_ts"))
        )
        # One state entry for each partition and block, not for each record.
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 9
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
