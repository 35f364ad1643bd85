"""History folding against a brute-force model, on random deliveries.

Stored documents and deliveries are made up by the test, with null key
parts, repeated keys and deliveries that share a record time.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse.config import HISTORY_COLUMNS
from fleetpulse.operators import history
from fleetpulse.sources.log import HISTORY_SCHEMA
from fleetpulse.streaming.keyed import HISTORY_DELTA_SCHEMA

BASE = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
key_part = st.sampled_from(["1", "2", None])
name_part = st.sampled_from(["speed", "Speed", None])
ts_part = st.sampled_from([1, 2, None])


def doc(did, name, ts, tag):
    return {"did": did, "timestamp": ts, "sensor_name": name, "value_type": "1", "string_value": None,
            "int_value": tag, "float_value": None, "eventTime": None, "receivedTime": None,
            "dbIngestion_time": "2026-03-02T00:00:00.000Z"}


stored_docs = st.lists(st.tuples(key_part, name_part, ts_part), max_size=6, unique=True).map(
    lambda keys: [doc(d, n, t, f"stored-{i}") for i, (d, n, t) in enumerate(keys)]
)
deliveries = st.lists(
    st.tuples(key_part, name_part, ts_part, st.integers(0, 5), st.integers(0, 1)), max_size=12
).map(
    lambda items: [
        {**doc(d, n, t, f"new-{i}"), "record_ts": BASE + dt.timedelta(seconds=sec), "partition": p, "offset": i}
        for i, (d, n, t, sec, p) in enumerate(items)
    ]
)


def key_of(d):
    return (d["did"], d["sensor_name"], d["timestamp"])


def model(stored, new, keep):
    out = {key_of(d): d["int_value"] for d in stored}
    order = sorted(new, key=lambda d: (d["record_ts"], d["partition"], d["offset"]))
    if keep == "last":
        for d in order:
            out[key_of(d)] = d["int_value"]
    else:
        for d in order:
            out.setdefault(key_of(d), d["int_value"])
    return out


def as_df(spark, rows, schema):
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored_docs, deliveries, st.integers(0, 12))
def test_fold_matches_the_model_and_refolds(spark, stored, new, cut):
    stored_df = as_df(spark, stored, HISTORY_SCHEMA)
    for keep in ("last", "first"):
        want = model(stored, new, keep)
        got = {(r.did, r.sensor_name, r.timestamp): r.int_value
               for r in history.fold(stored_df, as_df(spark, new, HISTORY_DELTA_SCHEMA), keep).collect()}
        assert got == want
        # folding part of the deliveries into a snapshot, then the rest, ends the same
        first, rest = new[:cut], new[cut:]
        snap = history.fold(stored_df, as_df(spark, first, HISTORY_DELTA_SCHEMA), keep, with_order=True)
        snap_rows = snap.collect()
        kept = [r.asDict() for r in snap_rows if r.stored]
        carried = [r.asDict() for r in snap_rows if not r.stored]
        again = history.fold(
            as_df(spark, kept, HISTORY_SCHEMA), as_df(spark, carried + rest, HISTORY_DELTA_SCHEMA), keep
        )
        assert {(r.did, r.sensor_name, r.timestamp): r.int_value for r in again.collect()} == want
        assert set(HISTORY_COLUMNS) <= set(again.columns)
