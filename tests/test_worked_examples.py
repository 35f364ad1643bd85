"""The pipeline's two worked examples: eight signal events of device 981.

Example 1 is messages 1 to 4, example 2 all eight.  Message 7 is a late
speed reading (its eventTime is older than message 3's) and message 8
repeats message 4's business key with other content.
"""

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import codec, history
from fleetpulse.operators.state import ARRIVAL, EVENT_TIME, latest_state, state_changelog
from tests.helpers import log_of, rows_of

DAY = "2025-10-27T"

# (timestamp as sent, name, value_type, float_value, int_value, eventTime, receivedTime, record time)
MESSAGES = [
    ("1761559635000", "odometer", "0", 101.50, "0", "10:07:15.000", "10:07:15.875", "10:07:16.334"),
    ("1761559635234", "soc", "1", 0, 100, "10:07:15.234", "10:07:16.875", "10:07:17.334"),
    ("1761559636061", "speed", "1", 0, 25, "10:07:16.061", "10:07:16.567", "10:07:18.334"),
    ("1761559636985", "ignition_status", "1", 0, 1, "10:07:16.985", "10:07:17.324", "10:07:18.363"),
    ("1761559715000", "odometer", "0", 102.50, "0", "10:08:35.000", "10:08:36.263", "10:08:36.363"),
    ("1761559715563", "soc", "1", 0, 100, "10:08:35.563", "10:08:36.563", "10:08:36.663"),
    ("1761559716663", "speed", "1", 0, 65, "10:06:36.663", "10:08:37.563", "10:08:37.663"),
    ("1761559636985", "ignition_status", "1", 0, 1, "10:08:36.663", "10:08:37.563", "10:08:37.663"),
]


def example_log(spark, count):
    rows = []
    for i, (tstamp, name, vt, fv, iv, et, rt, rec) in enumerate(MESSAGES[:count]):
        value = {
            "did": "981",
            "timestamp": tstamp,
            "name": name,
            "value_type": vt,
            "float_value": fv,
            "string_value": "",
            "int_value": iv,
            "eventTime": f"{DAY}{et}Z",
            "receivedTime": f"{DAY}{rt}Z",
        }
        rows.append(("981", value, 0, i, f"{DAY}{rec}Z"))
    return log_of(spark, rows)


STATE = ["did", "eventTime", "odo", "soc", "speed", "ignition", "ingestion_time"]


@pytest.mark.parametrize("order", [ARRIVAL, EVENT_TIME])
def test_example_one_state_either_order(spark, order):
    states = latest_state(codec.decode(example_log(spark, 4)), order)
    assert rows_of(states, *STATE) == [
        ("981", f"{DAY}10:07:16.985Z", 101.5, 100, 25, 1, f"{DAY}10:07:18.363Z")
    ]


def test_example_two_state_by_event_time(spark):
    states = latest_state(codec.decode(example_log(spark, 8)), EVENT_TIME)
    assert rows_of(states, *STATE) == [
        ("981", f"{DAY}10:08:36.663Z", 102.5, 100, 25, 1, f"{DAY}10:08:37.663Z")
    ]


def test_example_two_state_by_arrival(spark):
    states = latest_state(codec.decode(example_log(spark, 8)), ARRIVAL)
    assert rows_of(states, *STATE) == [
        ("981", f"{DAY}10:08:36.663Z", 102.5, 100, 65, 1, f"{DAY}10:08:37.663Z")
    ]


def test_example_one_history(spark):
    normalized = codec.normalize(codec.decode(example_log(spark, 4)))
    docs = history.one_per_key(normalized, "last")
    got = rows_of(docs, "sensor_name", "timestamp", "int_value", "float_value", "dbIngestion_time")
    assert got == sorted(
        [
            ("odometer", 1761559635000, "0", 101.5, f"{DAY}10:07:16.334Z"),
            ("soc", 1761559635234, "100", 0.0, f"{DAY}10:07:17.334Z"),
            ("speed", 1761559636061, "25", 0.0, f"{DAY}10:07:18.334Z"),
            ("ignition_status", 1761559636985, "1", 0.0, f"{DAY}10:07:18.363Z"),
        ],
        key=repr,
    )


@pytest.mark.parametrize("keep,dropped_event_time", [("last", "10:07:16.985"), ("first", "10:08:36.663")])
def test_example_two_history_keeps_one_of_the_repeated_key(spark, keep, dropped_event_time):
    normalized = codec.normalize(codec.decode(example_log(spark, 8)))
    docs = history.one_per_key(normalized, keep)
    assert docs.count() == 7
    times = {r.eventTime for r in docs.collect()}
    assert f"{DAY}{dropped_event_time}Z" not in times


def test_example_two_changelog_ends_in_state(spark):
    decoded = codec.decode(example_log(spark, 8))
    changes = state_changelog(decoded, ARRIVAL)
    last = changes.where(F.col("offset") == 7)
    assert rows_of(last, *STATE) == rows_of(latest_state(decoded, ARRIVAL), *STATE)
    speeds = [r.speed for r in changes.orderBy("offset").collect()]
    assert speeds == [None, None, 25, 25, 25, 25, 65, 65]
