"""Audits, merges and states at a point in time over small tables made up for the
test, with expected rows worked out by hand."""

import pytest
from pyspark.sql import types as T

from fleetpulse.functions.time import iso_millis
from fleetpulse.plans import audits, history, state
from fleetpulse.sources.log import HISTORY_SCHEMA, STORED_STATE_SCHEMA
from tests.helpers import log_of, rows_of, ts

HOUR, DAY = 3_600_000, 86_400_000


def at(day_and_hour):
    """March 2026: "10T09" is nine o'clock on the tenth."""
    return f"2026-03-{day_and_hour}:00:00Z"


def millis(day_and_hour):
    return int(ts(at(day_and_hour)).timestamp() * 1000)


def text(day_and_hour):
    return at(day_and_hour).replace("Z", ".000Z")


# Partition, offset, key, device, signal, reading, event time, arrival.
LOG = [
    (0, 0, "a", "a", "speed", "50", "10T10", "10T10"),
    (0, 1, "a", "a", "speed", "30", "10T09", "10T11"),  # late
    (0, 2, "a", "a", "soc", "80", "10T11", "10T12"),
    (0, 3, "a", "a", "soc", "80", "10T11", "12T00"),  # delivered again
    (0, 4, "a", "a", "speed", "31", "10T09", "13T00"),  # delivered again, with another reading
    (1, 0, None, "a", "soc", "70", "16T08", "16T08"),
    (2, 0, "b", "b", "odometer", 5.5, "02T00", "14T12"),
    (2, 1, "b", "b", "soc", "9", "14T00", "16T00"),
    (3, 0, "x", "d", "ignition_status", "1", "03T00", "03T00"),
]
STATES = [
    ("a", at("01T00"), 1.0, 5, 6, 1, text("01T00")),
    ("c", None, None, 44, None, None, text("01T00")),
    ("d", at("03T00"), None, None, None, 1, text("04T00")),
]
HISTORY = [
    ("a", millis("01T02"), "speed", "1", "", "10", None, at("01T02"), None, text("01T02")),
    ("a", millis("01T01"), "speed", "1", "", "20", None, at("01T01"), None, text("01T05")),  # stored late
    ("b", millis("02T00"), "odometer", "0", "", "0", 4.0, None, None, text("02T00")),
    (None, millis("02T00"), "soc", "1", "", "3", None, None, None, text("02T00")),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = []
    for partition, offset, key, did, name, value, happened, arrived in LOG:
        slot = "float_value" if name == "odometer" else "int_value"
        payload = {"did": did, "timestamp": millis(happened), "name": name, "eventTime": at(happened), slot: value}
        rows.append((key, payload, partition, offset, at(arrived)))
    log_of(spark, rows).withColumnRenamed("record_ts", "timestamp").write.parquet(f"{folder}/signal_log.parquet")
    spark.createDataFrame(STATES, STORED_STATE_SCHEMA).write.parquet(f"{folder}/state_store.parquet")
    spark.createDataFrame(HISTORY, HISTORY_SCHEMA).write.parquet(f"{folder}/history_store.parquet")
    return folder


EXPECTED = {
    audits.late_event_audit: [
        (0, 1, "a", "speed", text("10T09"), text("10T10"), HOUR),
        (0, 4, "a", "speed", text("10T09"), text("10T10"), HOUR),
    ],
    audits.redelivery_audit: [
        ("a", "soc", millis("10T11"), 2, 1, text("10T12"), text("12T00")),
        ("a", "speed", millis("10T09"), 2, 2, text("10T11"), text("13T00")),
    ],
    audits.device_partition_audit: [("a", 2, 1, 0, 6), ("d", 1, 0, 1, 1)],
    audits.signal_silence_audit: [
        ("a", "speed", text("10T10"), text("16T08"), 5 * DAY + 22 * HOUR),
        ("b", "odometer", text("02T00"), text("14T00"), 12 * DAY),
    ],
    state.state_ordering_diff: [("a", None, None, 70, 70, 31, 50, None, None)],
    state.state_as_of_time: [  # as of the 15th
        ("a", at("10T11"), None, 80, 50, None, text("12T00")),
        ("b", at("14T00"), 5.5, 9, None, None, text("16T00")),
        ("d", at("03T00"), None, None, None, 1, text("03T00")),
    ],
    state.state_as_of_arrival: [
        ("a", at("10T09"), None, 80, 31, None, text("13T00")),
        ("b", at("02T00"), 5.5, None, None, None, text("14T12")),
        ("d", at("03T00"), None, None, None, 1, text("03T00")),
    ],
    state.state_incremental_merge: [
        ("a", at("16T08"), 1.0, 70, 31, 1, text("16T08")),
        ("b", at("14T00"), 5.5, 9, None, None, text("16T00")),
        STATES[1],
        ("d", at("03T00"), None, None, None, 1, text("03T00")),
    ],
    state.state_reconcile: [("a", True, True, True), ("b", False, True, None), ("c", True, False, None), ("d", True, True, False)],
    state.state_rebuild_from_history: [
        ("a", at("01T02"), None, None, 10, None, text("01T02")),
        ("b", None, 4.0, None, None, None, text("02T00")),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job_returns_the_rows_worked_out_by_hand(spark, tables, job):
    found = job(spark, tables)
    times = [field.name for field in found.schema if isinstance(field.dataType, T.TimestampType)]
    assert rows_of(found.withColumns({name: iso_millis(name) for name in times})) == sorted(EXPECTED[job], key=repr)


@pytest.mark.parametrize("job,odometer", [(history.history_merge_into_store, 5.5), (history.history_insert_if_absent, 4.0)])
def test_merges_replace_or_keep_a_stored_document(spark, tables, job, odometer):
    found = job(spark, tables).collect()
    readings = {(r["did"], r["sensor_name"], r["timestamp"]): r["float_value"] if r["sensor_name"] == "odometer" else r["int_value"] for r in found}
    assert len(found) == len(readings)
    assert readings == {
        ("a", "speed", millis("01T01")): "20",
        ("a", "speed", millis("01T02")): "10",
        ("a", "speed", millis("10T09")): "31" if odometer == 5.5 else "30",
        ("a", "speed", millis("10T10")): "50",
        ("a", "soc", millis("10T11")): "80",
        ("a", "soc", millis("16T08")): "70",
        ("b", "odometer", millis("02T00")): odometer,
        ("b", "soc", millis("14T00")): "9",
        ("d", "ignition_status", millis("03T00")): "1",
        (None, "soc", millis("02T00")): "3",
    }
