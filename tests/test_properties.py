"""Latest state and change log against a brute-force model, on random logs.

The logs are made up by the test: a few devices, known and unknown signal
names, good and bad integer text, both ISO spellings, missing or invalid
eventTime, equal record times and copies of records.
"""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse.operators import codec
from fleetpulse.operators.state import ARRIVAL, EVENT_TIME, latest_state, state_changelog
from tests.helpers import log_of

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, tzinfo=UTC)
NAMES = ["odometer", "soc", "speed", "ignition_status", "Speed", "fault_code"]
INT_TEXT = ["0", "25", " 42", "-5", "abc", "12.7", "3000000000", "", "+7"]
COLUMN = {"odometer": "odo", "soc": "soc", "speed": "speed", "ignition_status": "ignition"}
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)$")


def event_strategy():
    return st.fixed_dictionaries(
        {
            "did": st.sampled_from(["1", "2", "3"]),
            "name": st.sampled_from(NAMES),
            "int_value": st.sampled_from(INT_TEXT),
            "float_value": st.floats(min_value=0, max_value=1000, allow_nan=False).map(lambda x: round(x, 2)),
            "sec": st.integers(min_value=0, max_value=40),
            "event_sec": st.one_of(st.none(), st.integers(min_value=0, max_value=60)),
            "spelling": st.sampled_from(["z", "offset", "bad", "missing"]),
            "partition": st.integers(min_value=0, max_value=2),
            "copies": st.integers(min_value=1, max_value=2),
        }
    )


def build(events):
    rows, records, next_offset = [], [], {}
    for e in events:
        offset = next_offset.get(e["partition"], 0)
        next_offset[e["partition"]] = offset + 1
        rec = BASE + dt.timedelta(seconds=e["sec"])
        when = BASE + dt.timedelta(seconds=e["event_sec"] or 0, milliseconds=123)
        value = {"did": e["did"], "timestamp": int((rec - BASE).total_seconds() * 1000) + 1772409600000,
                 "name": e["name"], "float_value": e["float_value"], "int_value": e["int_value"]}
        if e["spelling"] == "z":
            value["eventTime"] = when.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"
        elif e["spelling"] == "offset":
            value["eventTime"] = when.isoformat()
        elif e["spelling"] == "bad":
            value["eventTime"] = "not-a-time"
        record = (e["did"], value, e["partition"], offset, rec)
        records.append(record)
        rows.extend([record] * e["copies"])
    return rows, records


def reading(value, column):
    if column == "odo":
        return float(value["float_value"])
    m = re.match(r"^\s*([+-]?[0-9]+)\s*$", value["int_value"])
    if not m or not -(2**31) <= int(m.group(1)) < 2**31:
        return None
    return int(m.group(1))


def event_time(value, rec):
    text = value.get("eventTime")
    if text is not None and ISO.match(text):
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return BASE + dt.timedelta(milliseconds=value["timestamp"] - 1772409600000)


def model_state(records, order):
    def key(r):
        arrival = (r[4], r[2], r[3])
        return (event_time(r[1], r[4]), *arrival) if order == EVENT_TIME else arrival

    out = {}
    for r in sorted(records, key=key):
        did, value = r[0], r[1]
        s = out.setdefault(did, {"eventTime": None, "odo": None, "soc": None, "speed": None, "ignition": None})
        col = COLUMN.get(value["name"])
        if col is not None and reading(value, col) is not None:
            s[col] = reading(value, col)
        if value.get("eventTime") is not None:
            s["eventTime"] = value["eventTime"]
        s["ingestion_time"] = r[4].strftime("%Y-%m-%dT%H:%M:%S.000Z")
    return out


def as_dict(row):
    d = row.asDict()
    return {k: d[k] for k in ("eventTime", "odo", "soc", "speed", "ignition", "ingestion_time")}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event_strategy(), min_size=1, max_size=25))
def test_state_and_changelog_match_the_model(spark, events):
    rows, records = build(events)
    decoded = codec.decode(log_of(spark, rows))
    for order in (ARRIVAL, EVENT_TIME):
        got = {r.did: as_dict(r) for r in latest_state(decoded, order).collect()}
        assert got == model_state(records, order)
        changes = {(r.partition, r.offset): as_dict(r) for r in state_changelog(decoded, order, chunk_seconds=7).collect()}
        assert len(changes) == len(records)
        for r in records:
            arrival = (r[4], r[2], r[3])
            upto = [x for x in records if x[0] == r[0] and (x[4], x[2], x[3]) <= arrival]
            assert changes[(r[2], r[3])] == model_state(upto, order)[r[0]]
