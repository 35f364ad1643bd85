"""Jobs whose values are JSON text: checked by exact round trips.

Publishing and encoding are compared after parsing the JSON back, against
the jobs they publish or the readings they encode.
"""

import json
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from fleetpulse.operators import codec
from fleetpulse.plans import readings, state, stored
from fleetpulse.sources.log import envelope
from fleetpulse.streaming import events as stream_events


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.01"


def parsed_values(df, fields):
    out = []
    for r in df.collect():
        doc = json.loads(r.value)
        assert sorted(doc) == sorted(fields)
        out.append((r.key, r.partition, r.offset, *[doc[f] for f in fields]))
    return sorted(out, key=repr)


def test_streamed_records_of_a_key_keep_their_file_number(spark, tables, scratch):
    log = spark.read.parquet(f"{tables}/signal_log.parquet").limit(3000)
    for half in log.randomSplit([0.5, 0.5], seed=1):
        half.coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    got = stream_events.stream_publish_normalized(spark, tables, f"{scratch}/out", f"{scratch}/in", 1, topic_partitions=5)
    rows = got.select("key", "partition", "offset", F.substring("_metadata.file_name", 1, 10).alias("file"), "_metadata.file_path").collect()
    expected = codec.decode(envelope(log)).dropDuplicates(["partition", "offset"])
    assert len(rows) == expected.count() == len({(r.partition, r.offset) for r in rows})
    files = {}
    for r in rows:
        files.setdefault(r.key, set()).add(r.file)
    assert len(files.pop(None)) > 1  # records without a key are spread
    assert len({r.file_path.split("/v=")[0] for r in rows}) == 2
    assert all(len(found) == 1 for found in files.values())


def test_published_state_changes_parse_back(spark, tables):
    fields = ["did", "eventTime", "odo", "soc", "speed", "ignition", "ingestion_time"]
    got = parsed_values(state.publish_state_changelog(spark, tables), fields)
    expected = sorted(
        ((r.did, r.partition, r.offset, *[r[c] for c in fields])
         for r in state.state_changelog_batch(spark, tables).collect()),
        key=repr,
    )
    assert got == expected


def _iso(ms):
    import datetime as dt

    if ms is None:
        return None
    return dt.datetime.fromtimestamp(ms / 1000, tz=dt.timezone.utc).isoformat()


SLOTS = {"odometer": ("odo", "0"), "soc": ("soc", "1"), "speed": ("speed", "1"), "ignition_status": ("ignition", "1")}


def expected_event(r, name):
    column, value_type = SLOTS[name]
    reading = r[column]
    doc = {
        "did": r.did,
        "timestamp": r.timestamp,
        "eventTime": _iso(r.timestamp),
        "receivedTime": _iso(r.received_ms),
        "name": name,
        "value_type": value_type,
    }
    if name == "odometer":
        doc["float_value"] = None if reading is None else round(reading, 2)
    else:
        doc["int_value"] = None if reading is None else str(int(reading))
    return doc


def same_event(got, want):
    if sorted(got) != sorted(want):
        return False
    for k, v in want.items():
        g = got[k]
        if k == "float_value" and v is not None and g is not None:
            if not math.isclose(g, v, abs_tol=0.0100001):
                return False
        elif g != v:
            return False
    return True


def test_encoded_readings_carry_one_slot(spark, tables):
    src = {(r.did, r.timestamp, r.metric_type, r.received_ms, r.odo, r.soc, r.speed, r.ignition): r
           for r in spark.read.parquet(f"{tables}/device_readings.parquet").collect()}
    wanted = sorted((json.dumps(expected_event(r, r.metric_type), sort_keys=True) for r in src.values()
                     if r.metric_type in SLOTS), key=str)
    got = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in readings.encode_readings(spark, tables).collect())
    assert len(got) == len(wanted)
    for g, w in zip(got, wanted):
        assert same_event(json.loads(g), json.loads(w)), (g, w)


def test_all_signal_events_decode_back_to_the_readings(spark, tables):
    from fleetpulse.operators.state import with_readings

    encoded = readings.encode_readings_all_signals(spark, tables)
    raw = spark.read.parquet(f"{tables}/device_readings.parquet").collect()
    log = encoded.select(
        "key", "value", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("record_ts"),
    )
    decoded = with_readings(codec.decode(log)).collect()
    got = sorted(
        (r.did, r.timestamp, r.name, r.odo if r.name == "odometer" else r[SLOTS[r.name][0]]) for r in decoded
    )
    want = []
    for r in raw:
        for name, (column, _) in SLOTS.items():
            reading = r[column]
            if reading is None:
                continue
            want.append((r.did, r.timestamp, name, round(reading, 2) if name == "odometer" else int(reading)))
    want.sort()
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:3] == w[:3]
        assert math.isclose(g[3], w[3], abs_tol=0.0100001), (g, w)


def test_document_ids_are_built_from_keys(spark, tables):
    ids = stored.state_document_ids(spark, tables)
    assert ids.where(~F.col("_id.did").eqNullSafe(F.col("did"))).count() == 0
    assert ids.schema["_id"].dataType == T.StructType([T.StructField("did", T.StringType())])
