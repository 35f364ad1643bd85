"""Trips, charging, faults, hours of use, daily figures and delays, with expected
rows worked out by hand.

The events are made up for the tests.
"""

import datetime as dt
import math
import random

from fleetpulse.functions.time import iso_millis
from fleetpulse.operators import codec
from fleetpulse.operators.latency import latency_report
from fleetpulse.operators.usage import charging_sessions, daily_usage, freeze_frames, kept_readings, trips, utilisation
from tests.helpers import log_of, rows_of, ts

SLOTS = {"odometer": "float_value", "fault_code": "string_value"}
CHUNKS = (60, 3600, 10**7)


def _log(spark, events):
    """Events (device, time, signal, reading), in the order in which they arrive."""
    rows = []
    for offset, (did, at, name, value) in enumerate(events):
        sent = f"2026-03-{at}Z"
        payload = {"did": did, "timestamp": int(ts(sent).timestamp() * 1000), "name": name, "eventTime": sent, SLOTS.get(name, "int_value"): value}
        rows.append((did, payload, 0, offset, "2026-03-20T00:00:00Z"))
    return codec.decode(log_of(spark, rows))


def test_a_trip_over_many_hours_and_odd_ignition_readings(spark):
    events = [
        ("a", "02T10:00:00", "odometer", 90.0),  # before any trip
        ("a", "02T10:05:00", "ignition_status", "1"),  # trip at offset 1
        ("a", "02T23:30:00", "odometer", 100.0),
        ("a", "03T02:00:00", "speed", "80"),
        ("a", "03T02:30:00", "ignition_status", "1"),  # still on
        ("a", "03T03:00:00", "ignition_status", "7"),  # no reading
        ("a", "03T07:15:00", "odometer", 190.5),
        ("a", "03T07:20:00", "ignition_status", "0"),  # its end
        ("a", "03T07:25:00", "speed", "120"),  # between trips
        ("a", "03T07:30:00", "ignition_status", "0"),
        ("a", "04T08:00:00", "ignition_status", "1"),  # open trip without an odometer reading
        ("a", "04T08:30:00", "speed", "30"),
        ("a", "02T12:00:00", "speed", "95"),  # arrives late, belongs to the first trip
        ("b", "02T10:00:00", "ignition_status", "0"),
        (None, "02T10:00:00", "ignition_status", "1"),
    ]
    readings = kept_readings(_log(spark, events))
    expected = [
        ("a", 0, 1, "2026-03-02T10:05:00.000Z", "2026-03-03T07:20:00.000Z", 90.5, 95),
        ("a", 0, 10, "2026-03-04T08:00:00.000Z", None, None, 30),
    ]
    for chunk_seconds in CHUNKS:
        found = trips(readings, chunk_seconds).withColumns({"start_ts": iso_millis("start_ts"), "end_ts": iso_millis("end_ts")})
        assert rows_of(found) == expected


def test_charging_starts_at_the_last_lowest_and_ends_at_the_first_highest_reading(spark):
    events = [
        ("a", "02T09:00:00", "odometer", 12.5),
        ("a", "02T10:00:00", "soc", "60"),
        ("a", "02T11:00:00", "soc", "40"),  # falls: a new stretch
        ("a", "02T12:00:00", "soc", "40"),  # charging starts
        ("a", "02T12:30:00", "odometer", 13.0),  # too late for this session
        ("a", "02T13:00:00", "soc", "130"),  # no reading
        ("a", "02T23:00:00", "soc", "55"),
        ("a", "03T01:00:00", "soc", "90"),  # charging ends
        ("a", "03T02:00:00", "soc", "90"),
        ("a", "03T03:00:00", "soc", "89"),  # a stretch without a rise
        ("a", "03T04:00:00", "soc", "10"),
        ("a", "03T05:00:00", "soc", "11"),
        ("b", "02T10:00:00", "soc", "1"),
        ("b", "02T10:00:01", "soc", "2"),
        ("a", "02T22:00:00", "soc", "41"),  # arrives late
    ]
    readings = kept_readings(_log(spark, events))
    expected = [
        ("a", 0, 3, "2026-03-02T12:00:00.000Z", "2026-03-03T01:00:00.000Z", 40, 90, 12.5),
        ("a", 0, 10, "2026-03-03T04:00:00.000Z", "2026-03-03T05:00:00.000Z", 10, 11, 13.0),
        ("b", 0, 12, "2026-03-02T10:00:00.000Z", "2026-03-02T10:00:01.000Z", 1, 2, None),
    ]
    for chunk_seconds in CHUNKS:
        found = charging_sessions(readings, chunk_seconds).withColumns({"start_ts": iso_millis("start_ts"), "end_ts": iso_millis("end_ts")})
        assert rows_of(found) == sorted(expected, key=repr)


def test_a_fault_shows_what_was_known_when_it_happened(spark):
    events = [
        ("a", "02T10:00:00", "odometer", 100.0),
        ("a", "02T11:00:00", "speed", "80"),
        ("a", "05T10:00:00", "fault_code", "P0A80"),
        ("a", "05T10:00:01", "speed", "0"),  # after the fault
        ("a", "05T09:59:59", "speed", "70"),  # arrives later, but happened before
        ("a", "05T09:59:59", "ignition_status", "abc"),  # no reading
        ("b", "02T10:00:00", "fault_code", ""),
        ("b", "02T10:00:00", "warning", "7"),
    ]
    readings = kept_readings(_log(spark, events))
    for chunk_seconds in CHUNKS:
        found = freeze_frames(readings, ["fault_code"], chunk_seconds)
        times = [name for name in found.columns if name.endswith("_ts")]
        assert rows_of(found.withColumns({name: iso_millis(name) for name in times})) == [
            (0, 2, "a", "2026-03-05T10:00:00.000Z", "P0A80", 100.0, "2026-03-02T10:00:00.000Z", None, None,
             70, "2026-03-05T09:59:59.000Z", None, None),
            (0, 6, "b", "2026-03-02T10:00:00.000Z", "", *[None] * 8),
        ]
    assert freeze_frames(readings, ["fault_code", "warning"]).count() == 3


def test_hours_of_use_are_split_at_midnight_and_add_up(spark):
    events = [
        ("a", "02T20:00:00", "speed", "50"),  # ignition unknown
        ("a", "02T21:00:00", "ignition_status", "1"),  # drives over midnight
        ("a", "03T01:00:00", "speed", "0"),  # idles
        ("a", "03T01:30:00", "ignition_status", "5"),  # no reading
        ("a", "03T02:00:00", "ignition_status", "0"),  # parked for days
        ("a", "05T06:00:00", "soc", "50"),  # the last event
        ("b", "03T01:00:00", "soc", "50"),  # a single event spans no time
    ]
    readings = kept_readings(_log(spark, events))
    day = {d: dt.date(2026, 3, d) for d in (2, 3, 4, 5)}
    expected = [
        ("a", day[2], 3.0, 0.0, 0.0, 1.0),
        ("a", day[3], 1.0, 1.0, 22.0, 0.0),
        ("a", day[4], 0.0, 0.0, 24.0, 0.0),
        ("a", day[5], 0.0, 0.0, 6.0, 0.0),
    ]
    for chunk_seconds in CHUNKS:
        assert rows_of(utilisation(readings, chunk_seconds=chunk_seconds)) == expected
    assert rows_of(utilisation(readings, day[3], day[4])) == expected[1:3]


def test_distances_go_on_from_the_last_day_with_a_reading(spark):
    events = [
        ("a", "02T10:00:00", "odometer", 100.0),
        ("a", "02T23:59:59", "odometer", 130.0),
        ("a", "03T00:00:00", "speed", "50"),  # a day without an odometer reading
        ("a", "03T05:00:00", "speed", "70"),
        ("a", "05T01:00:00", "odometer", 150.0),
        ("a", "05T02:00:00", "soc", "41"),
        ("a", "05T03:00:00", "soc", "40"),
        ("a", "05T03:00:00", "soc", "39"),  # delivered again with another reading
        ("b", "05T03:00:00", "odometer", 7.0),
    ]
    day = {d: dt.date(2026, 3, d) for d in (2, 3, 5)}
    assert rows_of(daily_usage(kept_readings(_log(spark, events)))) == [
        ("a", day[2], 2, 30.0, None, None),
        ("a", day[3], 2, None, 70, None),
        ("a", day[5], 3, 20.0, None, 39),
        ("b", day[5], 1, 0.0, None, None),
    ]


def test_percentiles_equal_a_plain_sort(spark):
    rng = random.Random(2)
    day, groups, rows = dt.date(2026, 3, 2), {}, []
    for name, size in (("speed", 1000), (None, 101), ("soc", 1), ("odd", 3)):
        delays = [rng.choice([rng.randrange(-5, 5), int(rng.expovariate(1e-7)), None if name else 4]) for _ in range(size)]
        groups[name] = delays if name != "odd" else [None] * size
        rows += [(day, name, "upload", delay) for delay in groups[name]]
    got = latency_report(spark.createDataFrame(rows, "day date, name string, stage string, delay_ms long"))
    expected = []
    for name, delays in groups.items():
        known = sorted(d for d in delays if d is not None)
        found = [known[math.ceil(len(known) * p / 100) - 1] if known else None for p in (50, 95, 99, 100)]
        expected.append((day, name, "upload", len(delays), len(delays) - len(known), *found))
    assert rows_of(got) == sorted(expected, key=repr)
