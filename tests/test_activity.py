"""Hourly figures while the log grows, with late and redelivered events made up for the test."""

from fleetpulse.functions.time import iso_millis
from fleetpulse.streaming.activity import read_activity, start_activity_stream
from tests.helpers import log_of, rows_of, ts


def test_late_events_correct_past_hours_over_a_restart(spark, scratch):
    def run(first_offset, *events):
        rows = []
        for offset, (did, at, name, value) in enumerate(events, first_offset):
            sent = f"2026-03-02T{at}:00Z"
            payload = {"did": did, "timestamp": int(ts(sent).timestamp() * 1000), "name": name, "eventTime": sent, "int_value": value}
            rows.append((did, payload, 0, offset, "2026-03-05T00:00:00Z"))
        log_of(spark, rows).withColumnRenamed("record_ts", "timestamp").write.mode("append").parquet(f"{scratch}/in")
        start_activity_stream(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/ck", 1).awaitTermination()
        return rows_of(read_activity(spark, f"{scratch}/t").withColumn("hour", iso_millis("hour")))

    ten, eleven = "2026-03-02T10:00:00.000Z", "2026-03-02T11:00:00.000Z"
    first = [("a", "10:00", "speed", "0"), ("a", "10:59", "soc", "50"), ("b", "11:00", "speed", "70"), (None, "11:00", "speed", "99")]
    assert run(0, *first) == [(ten, 1, 0, 2, 0), (eleven, 1, 1, 1, 70)]
    # The same events again change nothing; a late one counts in its own hour.
    assert run(10, *first, ("b", "10:30", "speed", "20")) == [(ten, 2, 1, 3, 20), (eleven, 1, 1, 1, 70)]
