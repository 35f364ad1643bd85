"""Streaming consumers of the raw log: the history and the state sinks.

Each consumer has its own checkpoint, so it resumes after the last
micro-batch it committed and neither affects the other.  Both read the log
with a fixed schema, and no record is ever dropped for being late: there is
no watermark, and per-device state is kept for the whole run (one row per
device, so it stays small).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.config import SIGNALS, Signal, new_output_dir, table_path
from fleetpulse.operators import codec, history
from fleetpulse.operators.state import ARRIVAL, EVENT_TIME, latest_state
from fleetpulse.sources.log import read_log_stream, state_schema
from fleetpulse.streaming import keyed
from fleetpulse.streaming.trigger import start

# Name of the key-value state store that keeps streaming state on local disk
# with changelog checkpoints, instead of in executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a
    state store; must run before a stateful query first starts.  Changelog
    checkpointing then uploads only each batch's changes, not whole files."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
        changelog = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
        if spark.conf.get(changelog, None) in (None, "false"):
            spark.conf.set(changelog, "true")


def start_history_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    keep: str = "last",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
    base: str | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Keep a history table upserted by business key from a log stream.

    Every micro-batch is decoded; undecodable records go to the
    table's quarantine output, and the batch's deliveries (the last or the
    first per key, with their arrival position) go to its deltas.  With
    ``compact_every``, every that many batches the table (on top of the
    stored collection ``base``) is folded into a new snapshot, so reads stay
    one snapshot plus a few batches.
    """
    if compact_every and base is None:
        raise ValueError("compact_every needs the stored collection as base: snapshots replace it for readers")
    stream = read_log_stream(spark, source, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # Each output reads the batch anew: parsed records are several times as large as
        # the log's files, too large to be kept.  The quarantine parses only doubtful ones.
        bad = codec.quarantine(batch)
        keyed.write_delta(bad.dropDuplicates(["partition", "offset"]), table, batch_id, keyed.QUARANTINE)
        rows = history.one_per_key(codec.normalize(codec.decode(batch)), keep, with_order=True)
        keyed.write_delta(rows, table, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            keyed.compact_history_table(spark, table, base, keep)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(writer, available_now, interval)


def start_state_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    order: str = ARRIVAL,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
    base: str | None = None,
    compact_every: int | None = None,
    signals: Sequence[Signal] = SIGNALS,
) -> StreamingQuery:
    """Maintain the latest state per device from a log stream and replace
    each updated device's row whole after every micro-batch.

    The aggregation runs in update mode, so a batch emits the full current
    row of each device it touched; writes are retried 5 times, 750 ms apart.
    With ``compact_every``, every that many batches the table (on top of the
    stored collection ``base``) is folded into a new snapshot.  A table belongs
    to one stream, as rows are replaced whole; a second one is refused.  For
    other ``signals`` start a new table and checkpoint.
    """
    if compact_every and base is None:
        raise ValueError("compact_every needs the stored collection as base: snapshots replace it for readers")
    use_rocksdb_state(spark)
    events = codec.decode(read_log_stream(spark, source, max_files_per_trigger))
    states = latest_state(events, order, signals=signals).select(
        *[F.col(field.name).cast(field.dataType) for field in state_schema(signals)]
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        keyed.require_one_writer(spark, table)
        keyed.write_delta(batch, table, batch_id, retry=True)
        if compact_every and (batch_id + 1) % compact_every == 0:
            keyed.compact_state_table(spark, table, base, signals)

    writer = (
        states.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, available_now, interval)


def start_state_topic_sink(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Keep a state table from the published state topic, replacing documents by
    the device id in their value.

    Each is written with its position in the topic, which decides between
    versions.  So nothing is kept in memory between batches, they may come in any
    order, and several streams can write one table.  Deletion markers and values
    that are no JSON object or name no device change nothing.  Failed writes are
    retried 5 times, 750 ms apart.
    """
    topic = read_log_stream(spark, source, max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        versions = codec.read_documents(batch.where(F.col("value").isNotNull())).where(F.col("did").isNotNull())
        newest = versions.groupBy("did").agg(F.max(F.struct("offset", "partition", F.struct(*state_schema().fieldNames()).alias("row"))).alias("v"))
        keyed.write_delta(newest.select("v.offset", "v.partition", "v.row.*"), table, batch_id, retry=True)

    writer = topic.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return start(writer, available_now, interval)


def state_topic_sink(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the state topic into the stored state collection until it is
    drained; returns the documents then, with their ids."""
    target, checkpoint = _paths(spark, "state_topic_sink", target, checkpoint)
    source = source or table_path(tables_dir, "state_changelog")
    start_state_topic_sink(spark, source, target, checkpoint, max_files_per_trigger).awaitTermination()
    states = keyed.read_versioned_state(spark, target, table_path(tables_dir, "state_store"))
    return history.with_document_id(states, ["did"]).select("_id", *states.columns)


def _paths(spark: SparkSession, job: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    target = target or new_output_dir(spark, job)
    return target, checkpoint or f"{target}/_checkpoint"


def history_stream_ingest(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the raw log into the stored history, last delivery winning,
    until the log is drained; returns the history table then."""
    target, checkpoint = _paths(spark, "history_stream", target, checkpoint)
    source = source or table_path(tables_dir, "signal_log")
    start_history_stream(spark, source, target, checkpoint, "last", max_files_per_trigger).awaitTermination()
    return keyed.read_history_table(spark, target, table_path(tables_dir, "history_store"), "last")


def history_stream_keep_first(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the raw log into the stored history under the never-overwrite
    rule: unseen keys get their first delivery, whatever batch it came in."""
    target, checkpoint = _paths(spark, "history_stream_first", target, checkpoint)
    source = source or table_path(tables_dir, "signal_log")
    start_history_stream(spark, source, target, checkpoint, "first", max_files_per_trigger).awaitTermination()
    return keyed.read_history_table(spark, target, table_path(tables_dir, "history_store"), "first")


def state_stream_ingest(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the raw log into the stored state by arrival order until the
    log is drained; returns the state table then."""
    target, checkpoint = _paths(spark, "state_stream", target, checkpoint)
    source = source or table_path(tables_dir, "signal_log")
    start_state_stream(spark, source, target, checkpoint, ARRIVAL, max_files_per_trigger).awaitTermination()
    return keyed.read_state_table(spark, target, table_path(tables_dir, "state_store"))


def state_stream_ingest_event_time(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the raw log into the stored state where a late reading never
    replaces a newer one."""
    target, checkpoint = _paths(spark, "state_stream_event_time", target, checkpoint)
    source = source or table_path(tables_dir, "signal_log")
    start_state_stream(spark, source, target, checkpoint, EVENT_TIME, max_files_per_trigger).awaitTermination()
    return keyed.read_state_table(spark, target, table_path(tables_dir, "state_store"))


def telemetry_service_run(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the history and the state consumers side by side on one log,
    each with its own checkpoint, let both drain and report how many rows
    each target then holds."""
    root = target or new_output_dir(spark, "service")
    source = source or table_path(tables_dir, "signal_log")
    hist_q = start_history_stream(
        spark, source, f"{root}/history", f"{root}/checkpoints/history", "last", max_files_per_trigger
    )
    state_q = start_state_stream(
        spark, source, f"{root}/state", f"{root}/checkpoints/state", ARRIVAL, max_files_per_trigger
    )
    hist_q.awaitTermination()
    state_q.awaitTermination()
    hist = keyed.read_history_table(spark, f"{root}/history", table_path(tables_dir, "history_store"), "last")
    state = keyed.read_state_table(spark, f"{root}/state", table_path(tables_dir, "state_store"))
    counts = hist.select(F.lit("history").alias("target"), F.count(F.lit(1)).alias("row_count")).unionByName(
        state.select(F.lit("state").alias("target"), F.count(F.lit(1)).alias("row_count"))
    )
    return counts


def history_stream_compact(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the raw log into the stored history, then fold the streamed
    batches into a snapshot clustered by business key; reads of the table
    are then one scan of the snapshot plus any batches written since."""
    target, checkpoint = _paths(spark, "history_stream_compact", target, None)
    source = source or table_path(tables_dir, "signal_log")
    base = table_path(tables_dir, "history_store")
    start_history_stream(spark, source, target, checkpoint, "last", max_files_per_trigger).awaitTermination()
    keyed.compact_history_table(spark, target, base, "last")
    return keyed.read_history_table(spark, target, base, "last")
