"""Decoding against Python's strict JSON reader, on random payloads.

Payloads are made up by the test: fields present or missing, numbers bare
or quoted, bad numbers, JSON that is not an object, and broken text.
"""

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse.operators import codec
from tests.helpers import log_of

INT_RE = re.compile(r"^\s*([+-]?[0-9]+)\s*$")
NUMBER_TEXT = ["12.5", " 42 ", "-3", "1e3", "0", "NaN"]
BAD_TEXT = ["yesterday", "12,5", "", "abc"]

text_field = st.one_of(st.none(), st.text(max_size=6), st.integers(-5, 500))
timestamp_field = st.one_of(
    st.none(),
    st.integers(0, 2**40),
    st.integers(0, 2**40).map(str),
    st.sampled_from(["+7", " 9 ", "1.5", "yesterday", ""]),
    st.floats(min_value=0.5, max_value=10.5, allow_nan=False).filter(lambda x: not x.is_integer()),
)
float_field = st.one_of(
    st.none(),
    st.integers(-100, 100),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
    st.sampled_from(NUMBER_TEXT + BAD_TEXT),
    st.booleans(),
)
payload = st.fixed_dictionaries(
    {},
    optional={
        "did": text_field,
        "timestamp": timestamp_field,
        "name": text_field,
        "float_value": float_field,
        "int_value": text_field,
        "eventTime": text_field,
        "fw": text_field,
    },
)
raw_text = st.one_of(
    payload.map(json.dumps),
    st.sampled_from(["null", "42", "[1, 2]", '"text"', "", "  ", '{"did": "1", "timestamp": 17', "{did: 1}"]),
)


def expected(value):
    """(verdict, decoded fields) by the decoding rules, using strict JSON."""
    if value is None or value.strip() == "":
        return "bad", None
    try:
        doc = json.loads(value)
    except ValueError:
        return "bad", None
    if not isinstance(doc, dict):
        return "bad", None
    ts = doc.get("timestamp")
    if ts is not None:
        if isinstance(ts, bool) or isinstance(ts, float):
            return "bad", None
        if isinstance(ts, str):
            m = INT_RE.match(ts)
            if not m:
                return "bad", None
            ts = int(m.group(1))
    fv = doc.get("float_value")
    if fv is not None:
        if isinstance(fv, bool):
            return "bad", None
        try:
            fv = float(fv)
        except ValueError:
            return "bad", None

    def text(v):
        return None if v is None else (v if isinstance(v, str) else json.dumps(v))

    return "good", (text(doc.get("did")), ts, text(doc.get("name")), fv, text(doc.get("int_value")), text(doc.get("eventTime")))


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return a == b or (a != a and b != b) or abs(a - b) <= 1e-9 * max(1.0, abs(a))
    return a == b


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(raw_text, min_size=1, max_size=30))
def test_decode_matches_strict_json_rules(spark, values):
    when = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    log = log_of(spark, [("k", v, 0, i, when) for i, v in enumerate(values)])
    events, bad = codec.split(log)
    got = {r.offset: (r.did, r.timestamp, r.name, r.float_value, r.int_value, r.eventTime) for r in events.collect()}
    quarantined = {r.offset for r in bad.collect()}
    for i, v in enumerate(values):
        verdict, fields = expected(v)
        if verdict == "bad":
            assert i in quarantined and i not in got, v
        else:
            assert i in got and i not in quarantined, v
            assert all(same(a, b) for a, b in zip(got[i], fields)), (v, got[i], fields)
