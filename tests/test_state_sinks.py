"""State tables: from the state topic, with other signals, and with one writer.

The records are made up for the tests.
"""

import dataclasses
import json

import duckdb
import pytest

from fleetpulse.config import SIGNALS, WIDER_SIGNALS
from fleetpulse.plans import state as state_jobs
from fleetpulse.plans.stored import states_of
from fleetpulse.sources.log import ENVELOPE_SCHEMA, state_schema
from fleetpulse.streaming import ingest, keyed
from tests.helpers import rows_of, ts

AT = ts("2026-03-05T10:00:00Z")


def _document(did, odo=None, **more):
    return json.dumps({"did": did, "eventTime": "x", "odo": odo, "soc": None, "speed": 3, "ignition": 1, "ingestion_time": "y", **more})


def _land(spark, folder, records):
    spark.createDataFrame([(*r, AT) for r in records], ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


# Positions (offset, partition) decide, so the later batches hold older versions too.
BATCHES = [
    [("a", _document("a", 5.0), 0, 50), ("b", None, 0, 90), ("c", "no object", 0, 91), ("k", _document(None), 0, 92)],
    [("a", _document("a", 4.0), 1, 49), ("other", _document("b", 7.0), 0, 3)],
    [("a", _document("a", None, soc="8"), 1, 50), ("a", _document("a", 5.0), 0, 50), ("new", _document("n", 1.0), 0, 1)],
]


def test_topic_sink_keeps_the_newest_document_in_any_order_and_over_a_restart(spark, scratch, monkeypatch):
    stored = [("a", "s", 1.0, 1, 1, 1, "s"), ("b", "s", 2.0, 2, 2, 2, "s"), ("c", "s", None, 3, 3, 3, "s")]
    spark.createDataFrame(stored, state_schema()).write.parquet(f"{scratch}/state_store.parquet")
    expected = [
        ("a", "x", None, 8, 3, 1, "y"),
        ("b", "x", 7.0, None, 3, 1, "y"),
        ("c", "s", None, 3, 3, 3, "s"),
        ("n", "x", 1.0, None, 3, 1, "y"),
    ]
    write_version, failures = keyed.write_version, [1, 1]

    def failing_twice(*args, **options):
        if failures:
            failures.pop()
            raise OSError("the storage is away")
        return write_version(*args, **options)

    monkeypatch.setattr(keyed, "write_version", failing_twice)
    for name, batches in (("forward", BATCHES), ("backward", BATCHES[::-1])):
        for batch in batches:  # each run goes on from the checkpoint of the last
            _land(spark, f"{scratch}/{name}", batch)
            got = ingest.state_topic_sink(spark, scratch, f"{scratch}/{name}_table", source=f"{scratch}/{name}")
        assert rows_of(got.drop("_id")) == expected
        assert all(r["_id"].did == r.did for r in got.collect())
    assert not failures


def test_a_second_stream_on_a_state_table_is_refused(spark, data_dir, scratch):
    log = f"{data_dir}/sf0.001/signal_log.parquet"
    ingest.start_state_stream(spark, log, f"{scratch}/t", f"{scratch}/one").awaitTermination()
    with pytest.raises(Exception, match="another stream"):
        ingest.start_state_stream(spark, log, f"{scratch}/t", f"{scratch}/two").awaitTermination()


def test_lookups_in_streamed_tables_skip_row_groups(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    ingest.start_state_stream(spark, f"{tables}/signal_log.parquet", f"{scratch}/s", f"{scratch}/s_ck").awaitTermination()
    ingest.start_history_stream(spark, f"{tables}/signal_log.parquet", f"{scratch}/h", f"{scratch}/h_ck").awaitTermination()
    for table, read, base in (("s", keyed.read_state_table, "state_store"), ("h", keyed.read_history_table, "history_store")):
        found = read(spark, f"{scratch}/{table}", f"{tables}/{base}.parquet").where("did = '7781'")
        assert found.count() > 0
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("EqualTo(did,7781)") == plan.count("PushedFilters")
        # Where few devices repeat, a dictionary lists them and serves as the filter.
        files = f"{scratch}/{table}/deltas/*/*/*.parquet"
        known = "bloom_filter_offset IS NOT NULL OR dictionary_page_offset IS NOT NULL"
        chunks = f"SELECT count(*), count(*) FILTER ({known}) FROM parquet_metadata('{files}') WHERE path_in_schema = 'did'"
        total, searchable = duckdb.sql(chunks).fetchall()[0]
        assert total == searchable > 0
    probe = "SELECT avg(bloom_filter_excludes::INT) FROM parquet_bloom_probe('{}', 'did', '{}')"
    files = f"{scratch}/s/deltas/*/*/*.parquet"
    absent = [duckdb.sql(probe.format(files, did)).fetchall()[0][0] for did in range(77810, 77840)]
    assert sum(absent) / len(absent) > 0.9  # a filter errs now and then


def test_other_signals_change_no_other_column(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    wide = state_jobs.state_signal_rollout(spark, tables)
    usual = rows_of(state_jobs.state_sink_replace(spark, tables))
    assert rows_of(wide.drop("fault_code", "tyre_pressure")) == usual
    assert wide.where("fault_code IS NOT NULL").count() > 0
    less = state_jobs.state_signal_rollout(spark, tables, signals=SIGNALS[1:])
    assert rows_of(less) == rows_of(wide.drop("odo", "fault_code", "tyre_pressure"))
    ingest.start_state_stream(
        spark, f"{tables}/signal_log.parquet", f"{scratch}/t", f"{scratch}/ck", signals=WIDER_SIGNALS
    ).awaitTermination()
    assert rows_of(keyed.read_state_table(spark, f"{scratch}/t", f"{tables}/state_store.parquet", signals=WIDER_SIGNALS)) == rows_of(wide)


def test_text_and_numbers_in_text_are_read_from_their_slot(spark):
    from fleetpulse.operators import codec
    from fleetpulse.operators.state import latest_state
    from tests.helpers import log_of

    weight = dataclasses.replace(SIGNALS[0], name="weight", slot="string_value", column="weight")
    values = [{"did": "a", "name": "fault_code", "string_value": ""}, {"did": "a", "name": "weight", "string_value": "1.5", "float_value": 9}]
    log = log_of(spark, [("a", value, 0, i, "2026-03-05T10:00:00Z") for i, value in enumerate(values)])
    row = latest_state(codec.decode(log), signals=(*WIDER_SIGNALS, weight)).first()
    assert (row.fault_code, row.weight, row.odo) == ("", 1.5, None)


def test_lists_of_devices_may_hold_nulls_and_repeats(spark):
    states = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "did string, speed int")
    assert rows_of(states_of(states, ["b", None, "b", "x"])) == [("b", 2)]
