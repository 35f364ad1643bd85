"""Streaming jobs over a log split into several files equal the batch jobs,
for any split, across a restart, and when a batch is written twice."""

import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetpulse.operators import codec, history
from fleetpulse.operators.state import ARRIVAL, EVENT_TIME, state_changelog
from fleetpulse.plans import history as history_jobs
from fleetpulse.plans import state as state_jobs
from fleetpulse.plans import stored as stored_jobs
from fleetpulse.sources.log import ENVELOPE_SCHEMA, read_log
from fleetpulse.streaming import changelog
from fleetpulse.streaming import events as stream_events
from fleetpulse.streaming import ingest, keyed
from tests.helpers import rows_of, ts


def land(spark, tables_dir, landing, pieces, reverse=False):
    """Write the log into ``pieces`` files by record time, one write per file
    so that each becomes its own micro-batch, oldest first unless reversed."""
    log = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{tables_dir}/signal_log.parquet")
    bucket = F.ntile(pieces).over(Window.orderBy("timestamp", "partition", "offset"))
    tagged = log.withColumn("_piece", bucket).cache()
    order = range(pieces, 0, -1) if reverse else range(1, pieces + 1)
    for i in order:
        tagged.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.mode("append").parquet(landing)
    tagged.unpersist()


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


def test_history_stream_equals_merge(spark, tables, scratch):
    land(spark, tables, f"{scratch}/in", 4)
    q = ingest.start_history_stream(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/ck", "last", 1)
    q.awaitTermination()
    got = keyed.read_history_table(spark, f"{scratch}/t", f"{tables}/history_store.parquet", "last")
    assert rows_of(got) == rows_of(history_jobs.history_merge_into_store(spark, tables))
    quarantined = keyed.read_quarantine(spark, f"{scratch}/t")
    assert quarantined.count() == codec.quarantine(read_log(spark, f"{tables}/signal_log.parquet")).dropDuplicates(["partition", "offset"]).count()


def test_keep_first_stream_with_batches_in_reverse_order(spark, tables, scratch):
    land(spark, tables, f"{scratch}/in", 4, reverse=True)
    q = ingest.start_history_stream(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/ck", "first", 1)
    q.awaitTermination()
    got = keyed.read_history_table(spark, f"{scratch}/t", f"{tables}/history_store.parquet", "first")
    assert rows_of(got) == rows_of(history_jobs.history_insert_if_absent(spark, tables))


def test_state_stream_equals_replace_and_survives_restart(spark, tables, scratch):
    log = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{tables}/signal_log.parquet")
    cut = F.col("timestamp") < F.lit("2026-03-15T00:00:00Z").cast("timestamp")
    log.where(cut).repartition(3).write.mode("append").parquet(f"{scratch}/in")
    base = f"{tables}/state_store.parquet"
    ingest.start_state_stream(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/ck", ARRIVAL, 1).awaitTermination()
    first = keyed.read_state_table(spark, f"{scratch}/t", base)
    batches_before = len(os.listdir(f"{scratch}/t/deltas"))
    log.where(~cut).repartition(3).write.mode("append").parquet(f"{scratch}/in")
    ingest.start_state_stream(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/ck", ARRIVAL, 1).awaitTermination()
    final = keyed.read_state_table(spark, f"{scratch}/t", base)
    assert rows_of(final) == rows_of(state_jobs.state_sink_replace(spark, tables))
    assert len(os.listdir(f"{scratch}/t/deltas")) > batches_before
    assert first.count() <= final.count()


def _land_by_partition(spark, tables, folder):
    """One file for each log partition, newest events of the first one last."""
    log = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{tables}/signal_log.parquet")
    for number in (0, 1, 2):
        log.where(F.col("partition") % 3 == number).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("order", [ARRIVAL, EVENT_TIME])
@pytest.mark.parametrize("split", ["in order", "reversed", "by partition"])
def test_changelog_stream_equals_the_batch_job_for_any_split(spark, tables, scratch, order, split):
    if split == "by partition":
        _land_by_partition(spark, tables, f"{scratch}/in")
    else:
        land(spark, tables, f"{scratch}/in", 3, reverse=split == "reversed")
    args = (spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", 1, order)
    changelog.start_changelog_stream(*args).awaitTermination()
    expected = state_changelog(codec.decode(read_log(spark, f"{tables}/signal_log.parquet")), order)
    assert rows_of(changelog.read_changes(spark, f"{scratch}/out")) == rows_of(expected)


def test_changelog_stream_reads_as_much_in_a_late_batch_as_in_an_early_one(spark, tables, scratch, monkeypatch):
    land(spark, tables, f"{scratch}/in", 12)
    monkeypatch.setattr(changelog, "FOLD_EVERY", 3)
    rows_read, read_deltas = {}, keyed.read_deltas

    def counted(session, target, schema, part, **bounds):
        found = read_deltas(session, target, schema, part, **bounds)
        rows_read[bounds["until"]] = rows_read.get(bounds["until"], 0) + found.count()
        return found

    monkeypatch.setattr(keyed, "read_deltas", counted)
    changelog.start_changelog_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", 1).awaitTermination()
    monkeypatch.undo()
    assert sorted(rows_read) == list(range(12))
    assert max(rows_read[n] for n in (9, 10, 11)) < 1.2 * max(rows_read[n] for n in (3, 4, 5))
    expected = state_changelog(codec.decode(read_log(spark, f"{tables}/signal_log.parquet")))
    assert rows_of(changelog.read_changes(spark, f"{scratch}/out")) == rows_of(expected)


def test_changelog_stream_shuffles_no_new_event_to_find_its_device(spark, tables, scratch, monkeypatch):
    plans = []

    def seen(events, *args, **options):
        plans.append(events.where("is_new")._jdf.queryExecution().optimizedPlan().toString())
        return state_changelog(events, *args, **options)

    monkeypatch.setattr(changelog, "state_changelog", seen)
    land(spark, tables, f"{scratch}/in", 2)
    changelog.start_changelog_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", 1).awaitTermination()
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)


@pytest.mark.parametrize("order", [ARRIVAL, EVENT_TIME])
def test_changelog_stream_splits_the_days_of_busy_devices(spark, tables, scratch, monkeypatch, order):
    land(spark, tables, f"{scratch}/in", 2, reverse=True)
    monkeypatch.setattr(changelog, "DEFAULT_CHUNK_ROWS", 1)
    changelog.start_changelog_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", 1, order).awaitTermination()
    expected = state_changelog(codec.decode(read_log(spark, f"{tables}/signal_log.parquet")), order)
    assert rows_of(changelog.read_changes(spark, f"{scratch}/out")) == rows_of(expected)


def test_last_published_record_of_a_device_is_its_current_state(spark, tables, scratch):
    land(spark, tables, f"{scratch}/in", 2, reverse=True)
    got = changelog.stream_publish_state(spark, tables, f"{scratch}/out", f"{scratch}/in", 1)
    assert sorted(r.key for r in got.collect()) == sorted(r.key for r in state_jobs.publish_state_changelog(spark, tables).collect())
    # The newer half came first, so the second batch publishes it anew.
    last = keyed.read_deltas(spark, f"{scratch}/out", keyed.RECORD_SCHEMA, changelog.TOPIC, after=0)
    ordered = {r.key: json.loads(r.value) for r in last.coalesce(1).collect()}
    current = {r.did: r.asDict() for r in state_jobs.state_batch_build(spark, tables).collect()}
    assert ordered and all(state == current[key] for key, state in ordered.items())


def test_normalize_stream_drops_copies_across_batches(spark, tables, scratch):
    land(spark, tables, f"{scratch}/in", 3)
    # the last piece again: every record in it is a copy of one already seen
    log = spark.read.parquet(f"{scratch}/in")
    log.orderBy(F.desc("timestamp")).limit(40).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    stream_events.start_normalize_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", 1).awaitTermination()
    got = spark.read.parquet(f"{scratch}/out")
    expected = codec.normalize(codec.decode(read_log(spark, f"{tables}/signal_log.parquet")).dropDuplicates(["partition", "offset"]))
    assert rows_of(got) == rows_of(expected)


def test_writing_a_batch_twice_adds_nothing(spark, tables, scratch):
    normalized = codec.normalize(codec.decode(read_log(spark, f"{tables}/signal_log.parquet")))
    rows = history.one_per_key(normalized, "last", with_order=True)
    keyed.write_delta(rows, f"{scratch}/t", 0)
    once = rows_of(keyed.read_history_table(spark, f"{scratch}/t", None))
    keyed.write_delta(rows, f"{scratch}/t", 0)
    assert rows_of(keyed.read_history_table(spark, f"{scratch}/t", None)) == once


def test_a_second_checkpoint_adds_to_the_table(spark, tables, scratch):
    """Two logs streamed into one table by consumers of their own, with a
    snapshot in between, end as one run over both."""
    log = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{tables}/signal_log.parquet")
    log.where("partition < 6").coalesce(1).write.parquet(f"{scratch}/in_1")
    log.where("partition >= 6").coalesce(1).write.parquet(f"{scratch}/in_2")
    base = f"{tables}/history_store.parquet"
    expected = rows_of(history_jobs.history_merge_into_store(spark, tables))
    for table, compact in ((f"{scratch}/t", False), (f"{scratch}/compacted", True)):
        for n in (1, 2):
            ingest.start_history_stream(spark, f"{scratch}/in_{n}", table, f"{table}/checkpoint_{n}").awaitTermination()
            if compact:
                keyed.compact_history_table(spark, table, base)
        assert rows_of(keyed.read_history_table(spark, table, base)) == expected


@pytest.mark.parametrize("keep", ["last", "first"])
def test_history_snapshot_then_more_batches(spark, tables, scratch, keep):
    """Compacting midway, then streaming older deliveries, ends as one run."""
    land(spark, tables, f"{scratch}/in", 4, reverse=True)
    base = f"{tables}/history_store.parquet"
    ingest.start_history_stream(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/ck", keep, 2).awaitTermination()
    before = rows_of(keyed.read_history_table(spark, f"{scratch}/t", base, keep))
    keyed.compact_history_table(spark, f"{scratch}/t", base, keep)
    assert rows_of(keyed.read_history_table(spark, f"{scratch}/t", base, keep)) == before
    # the same log again, in the other order, as later batches
    land(spark, tables, f"{scratch}/in", 3)
    ingest.start_history_stream(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/ck", keep, 1).awaitTermination()
    expected = history_jobs.history_merge_into_store if keep == "last" else history_jobs.history_insert_if_absent
    assert rows_of(keyed.read_history_table(spark, f"{scratch}/t", base, keep)) == rows_of(expected(spark, tables))


def test_state_snapshot_then_more_batches(spark, tables, scratch):
    land(spark, tables, f"{scratch}/in", 2)
    base = f"{tables}/state_store.parquet"
    ingest.start_state_stream(spark, f"{scratch}/in", f"{scratch}/t", f"{scratch}/ck", ARRIVAL, 1).awaitTermination()
    before = rows_of(keyed.read_state_table(spark, f"{scratch}/t", base))
    keyed.compact_state_table(spark, f"{scratch}/t", base)
    assert rows_of(keyed.read_state_table(spark, f"{scratch}/t", base)) == before


def test_streams_that_compact_themselves_end_as_one_run(spark, tables, scratch):
    land(spark, tables, f"{scratch}/in", 5)
    base_h = f"{tables}/history_store.parquet"
    base_s = f"{tables}/state_store.parquet"
    ingest.start_history_stream(
        spark, f"{scratch}/in", f"{scratch}/h", f"{scratch}/ckh", "last", 1, base=base_h, compact_every=2
    ).awaitTermination()
    ingest.start_state_stream(
        spark, f"{scratch}/in", f"{scratch}/s", f"{scratch}/cks", ARRIVAL, 1, base=base_s, compact_every=2
    ).awaitTermination()
    assert len(os.listdir(f"{scratch}/h/snapshots")) >= 2
    assert rows_of(keyed.read_history_table(spark, f"{scratch}/h", base_h)) == rows_of(
        history_jobs.history_merge_into_store(spark, tables)
    )
    assert rows_of(keyed.read_state_table(spark, f"{scratch}/s", base_s)) == rows_of(
        state_jobs.state_sink_replace(spark, tables)
    )


def test_streams_that_never_end_take_in_new_records(spark, tables, scratch):
    """Files that land while the streams run reach every output."""
    land(spark, tables, f"{scratch}/in", 1)
    spark.read.parquet(f"{tables}/state_changelog.parquet").where("partition < 3").coalesce(1).write.parquet(f"{scratch}/states")
    when = {"available_now": False, "interval": "0 seconds"}
    running = [
        stream_events.start_normalize_stream(spark, f"{scratch}/in", f"{scratch}/n", f"{scratch}/n_ck", **when),
        stream_events.start_compaction_stream(spark, f"{scratch}/states", f"{scratch}/c", f"{scratch}/c_ck", **when),
        changelog.start_changelog_stream(spark, f"{scratch}/in", f"{scratch}/s", f"{scratch}/s_ck", **when),
    ]
    try:
        for query in running:
            query.processAllAvailable()
        events = spark.read.parquet(f"{scratch}/n").count()
        extra = [("x", '{"did":"x","name":"speed","int_value":"5"}', 99, 1, ts("2026-03-30T00:00:00Z"))]
        spark.createDataFrame(extra, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        later = spark.read.parquet(f"{tables}/state_changelog.parquet").where("partition >= 3")
        later.coalesce(1).write.mode("append").parquet(f"{scratch}/states")
        for query in running:
            query.processAllAvailable()
    finally:
        for query in running:
            query.stop()
    assert spark.read.parquet(f"{scratch}/n").count() == events + 1
    assert [r.speed for r in changelog.read_changes(spark, f"{scratch}/s").where("did = 'x'").collect()] == [5]
    assert rows_of(stream_events.read_compacted(spark, f"{scratch}/c")) == rows_of(stored_jobs.compact_state_changelog(spark, tables))
