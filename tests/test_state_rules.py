"""Rules of the latest-state fold beyond the worked examples.

Events are made up for the tests.
"""

import dataclasses
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse.config import SIGNALS
from fleetpulse.operators import codec
from fleetpulse.operators.state import ARRIVAL, EVENT_TIME, chunk_widths, latest_state, state_changelog, with_chunks
from fleetpulse.sources.log import read_log
from tests.helpers import log_of, rows_of


def ev(did, name, ts, offset, rec, int_value=None, float_value=None, event_time=None):
    value = {"did": did, "timestamp": ts, "name": name}
    if int_value is not None:
        value["int_value"] = int_value
    if float_value is not None:
        value["float_value"] = float_value
    if event_time is not None:
        value["eventTime"] = event_time
    return (did, value, 0, offset, rec)


def state_of(spark, rows, order=ARRIVAL):
    return {r.did: r for r in latest_state(codec.decode(log_of(spark, rows)), order).collect()}


def test_bad_integers_leave_the_signal_unchanged(spark):
    rows = [ev("1", "speed", 1, 0, "2026-03-02T00:00:01Z", int_value="25")]
    for i, bad in enumerate(["abc", "12.7", "3000000000", "", "1e2", "0x1F"]):
        rows.append(ev("1", "speed", 2 + i, 1 + i, f"2026-03-02T00:00:0{2 + i}Z", int_value=bad))
    rows.append(ev("1", "speed", 9, 9, "2026-03-02T00:00:09Z", int_value=" -5 "))
    got = state_of(spark, rows)["1"]
    assert got.speed == -5


def test_zero_reading_replaces_earlier_value(spark):
    rows = [
        ev("1", "speed", 1, 0, "2026-03-02T00:00:01Z", int_value="25"),
        ev("1", "speed", 2, 1, "2026-03-02T00:00:02Z", int_value="0"),
    ]
    assert state_of(spark, rows)["1"].speed == 0


def test_unknown_names_only_move_the_times(spark):
    rows = [
        ev("1", "odometer", 1, 0, "2026-03-02T00:00:01Z", float_value=10.5, event_time="2026-03-02T00:00:01Z"),
        ev("1", "Speed", 2, 1, "2026-03-02T00:00:02Z", int_value="99", event_time="2026-03-02T00:00:02Z"),
        ev("2", "fault_code", 3, 2, "2026-03-02T00:00:03Z", int_value="7"),
    ]
    got = state_of(spark, rows)
    assert got["1"].odo == 10.5 and got["1"].speed is None
    assert got["1"].eventTime == "2026-03-02T00:00:02Z"
    assert got["1"].ingestion_time == "2026-03-02T00:00:02.000Z"
    assert (got["2"].odo, got["2"].soc, got["2"].speed, got["2"].ignition) == (None, None, None, None)


def test_null_device_gets_no_state(spark):
    rows = [ev(None, "speed", 1, 0, "2026-03-02T00:00:01Z", int_value="5")]
    assert state_of(spark, rows) == {}


def test_mixed_iso_spellings_compare_as_instants(spark):
    rows = [
        ev("1", "speed", 2, 0, "2026-03-02T00:00:01Z", int_value="50", event_time="2026-03-02T10:00:00.500000+00:00"),
        ev("1", "speed", 1, 1, "2026-03-02T00:00:02Z", int_value="40", event_time="2026-03-02T10:00:00.400Z"),
    ]
    assert state_of(spark, rows, EVENT_TIME)["1"].speed == 50
    assert state_of(spark, rows, ARRIVAL)["1"].speed == 40


def test_event_time_falls_back_to_timestamp_then_record_time(spark):
    rows = [
        ev("1", "soc", 1772409600000, 0, "2026-03-02T00:00:05Z", int_value="10", event_time="not-a-time"),
        ev("1", "soc", 1772409601000, 1, "2026-03-02T00:00:04Z", int_value="20", event_time=""),
    ]
    assert state_of(spark, rows, EVENT_TIME)["1"].soc == 20


def test_equal_event_time_higher_offset_wins(spark):
    same = "2026-03-02T10:00:00Z"
    rows = [
        ev("1", "soc", 1, 0, "2026-03-02T00:00:01Z", int_value="10", event_time=same),
        ev("1", "soc", 2, 1, "2026-03-02T00:00:01Z", int_value="20", event_time=same),
    ]
    assert state_of(spark, rows, EVENT_TIME)["1"].soc == 20


def test_empty_input_keeps_the_schema(spark):
    empty = codec.decode(log_of(spark, []))
    states = latest_state(empty, ARRIVAL)
    assert states.count() == 0
    assert states.columns == ["did", "eventTime", "odo", "soc", "speed", "ignition", "ingestion_time"]


@pytest.mark.parametrize("order", [ARRIVAL, EVENT_TIME])
def test_row_order_and_copies_change_nothing(spark, data_dir, order):
    log = read_log(spark, f"{data_dir}/odd/signal_log.parquet")
    rows = log.collect()
    random.Random(7).shuffle(rows)
    shuffled = spark.createDataFrame(rows + rows[:50], log.schema)
    a = rows_of(latest_state(codec.decode(log), order))
    b = rows_of(latest_state(codec.decode(shuffled.repartition(5)), order))
    assert a == b


@pytest.mark.parametrize("order", [ARRIVAL, EVENT_TIME])
def test_changelog_does_not_depend_on_chunk_width(spark, data_dir, order):
    decoded = codec.decode(read_log(spark, f"{data_dir}/sf0.001/signal_log.parquet"))
    fine = rows_of(state_changelog(decoded, order, chunk_seconds=60))
    coarse = rows_of(state_changelog(decoded, order, chunk_seconds=30 * 86400))
    assert fine == coarse


@pytest.mark.parametrize("order", [ARRIVAL, EVENT_TIME])
def test_last_change_of_each_device_is_its_state(spark, data_dir, order):
    decoded = codec.decode(read_log(spark, f"{data_dir}/odd/signal_log.parquet"))
    changes = state_changelog(decoded, order, chunk_seconds=600)
    arrival = decoded.select("partition", "offset", "record_ts").dropDuplicates(["partition", "offset"])
    ranked = changes.join(arrival, ["partition", "offset"])
    w = Window.partitionBy("did").orderBy(F.desc("record_ts"), F.desc("partition"), F.desc("offset"))
    last = ranked.withColumn("r", F.row_number().over(w)).where("r = 1")
    cols = ["did", "eventTime", "odo", "soc", "speed", "ignition", "ingestion_time"]
    assert rows_of(last, *cols) == rows_of(latest_state(decoded, order), *cols)


@pytest.mark.parametrize("order", [ARRIVAL, EVENT_TIME])
def test_busy_devices_get_narrow_chunks_without_changing_results(spark, data_dir, order):
    log = read_log(spark, f"{data_dir}/odd/signal_log.parquet")
    decoded = codec.decode(log)
    widths = chunk_widths(log, chunk_rows=1)
    assert widths.count() > 0
    plain = rows_of(state_changelog(decoded, order))
    adaptive = rows_of(state_changelog(decoded, order, widths=widths))
    assert plain == adaptive


def test_a_burst_after_a_long_silence_is_split_evenly(spark):
    """One record, and a year later one every second for hours."""
    seconds = F.when(F.col("id") == 0, F.lit(0)).otherwise(F.lit(365 * 86400) + F.col("id"))
    log = spark.range(20_000).select(F.lit("a").alias("key"), F.lit("a").alias("did"), F.timestamp_seconds(seconds).alias("record_ts"))
    chunks = with_chunks(log, 3600, chunk_widths(log, chunk_rows=100)).groupBy("_chunk").count()
    assert chunks.agg(F.max("count")).first()[0] <= 110


def test_a_new_signal_reaches_the_state_and_its_records(spark):
    """A fifth signal, made up for the test."""
    fuel = dataclasses.replace(SIGNALS[1], name="fuel", column="fuel")
    event = {"did": "a", "timestamp": 1, "name": "fuel", "value_type": "1", "int_value": "42"}
    events = codec.decode(log_of(spark, [("a", event, 0, 0, "2026-03-02T00:00:01.000Z")]))
    assert latest_state(events, ARRIVAL, signals=(*SIGNALS, fuel)).first().fuel == 42
    changes = state_changelog(events, ARRIVAL, signals=(*SIGNALS, fuel))
    assert '"fuel":42' in codec.publish_state(changes, signals=(*SIGNALS, fuel)).first().value


def test_unique_ids_may_skip_the_copy_collapse(spark, data_dir):
    log = read_log(spark, f"{data_dir}/sf0.001/signal_log.parquet").dropDuplicates(["partition", "offset"])
    decoded = codec.decode(log)
    assert rows_of(state_changelog(decoded, ARRIVAL, has_copies=False)) == rows_of(state_changelog(decoded, ARRIVAL))
