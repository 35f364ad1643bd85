"""Continuous event-level queries over the raw log and the state topic.

Outputs go to Parquet file sinks (exactly-once through their commit log)
or, where records must be grouped by key, to per-batch versions that
readers take once, so a replayed micro-batch adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.config import TOPIC_PARTITIONS, new_output_dir, table_path
from fleetpulse.operators import codec
from fleetpulse.operators.compaction import newest_versions, parse_versions
from fleetpulse.sources.log import read_log_stream
from fleetpulse.streaming import keyed
from fleetpulse.streaming.ingest import use_rocksdb_state
from fleetpulse.streaming.seen import distinct_offsets
from fleetpulse.streaming.trigger import start

_RECORD = ["partition", "offset"]


def distinct_records(stream: DataFrame, horizon: str | None = None) -> DataFrame:
    """Drop copies of a record (same partition and offset) across batches.

    Without a horizon the ranges of all offsets seen are kept (see ``seen``), which
    is exact whatever order the input comes in.  With a horizon (e.g.
    ``"1 hour"``) ids are forgotten once the record time watermark passes
    them, which is exact when copies arrive that close to the original.
    """
    if horizon:
        return stream.withWatermark("record_ts", horizon).dropDuplicatesWithinWatermark(_RECORD)
    return distinct_offsets(stream)


def append_to_parquet(df: DataFrame, output: str, checkpoint: str, **when) -> StreamingQuery:
    """Start an append-only Parquet sink; ``when`` says how long it runs (see ``trigger.start``)."""
    writer = df.writeStream.format("parquet").outputMode("append").option("path", output)
    return start(writer.option("checkpointLocation", checkpoint), **when)


def output_dirs(spark: SparkSession, job: str, target: str | None) -> tuple[str, str]:
    """Output and checkpoint folders of a streaming job below ``target``
    (a fresh folder in the shared location when none is given)."""
    root = target or new_output_dir(spark, job)
    return f"{root}/output", f"{root}/_checkpoint"


def start_normalize_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    dedupe_horizon: str | None = None,
    **when,
) -> StreamingQuery:
    """Append one normalized row per decodable record to a Parquet sink, until the
    log is drained or, with ``available_now=False``, without end."""
    use_rocksdb_state(spark)
    log = read_log_stream(spark, source, max_files_per_trigger, parse_parallelism=0)
    events = codec.decode(distinct_records(log, dedupe_horizon))
    return append_to_parquet(codec.normalize(events), output, checkpoint, **when)


def start_quarantine_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    dedupe_horizon: str | None = None,
    **when,
) -> StreamingQuery:
    """Append undecodable records, with a reason, to a Parquet sink."""
    use_rocksdb_state(spark)
    bad = distinct_records(codec.quarantine(read_log_stream(spark, source, max_files_per_trigger)), dedupe_horizon)
    return append_to_parquet(bad, output, checkpoint, **when)


def stream_normalize(spark: SparkSession, tables_dir: str, target: str | None = None,
                     source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Normalize the log continuously until it is drained; returns the
    appended output."""
    output, checkpoint = output_dirs(spark, "normalize_stream", target)
    start_normalize_stream(
        spark, source or table_path(tables_dir, "signal_log"), output, checkpoint, max_files_per_trigger
    ).awaitTermination()
    return spark.read.parquet(output)


def stream_quarantine(spark: SparkSession, tables_dir: str, target: str | None = None,
                      source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Side stream of undecodable records with a reason; bad input never
    stops the main stream because decoding never fails, it classifies."""
    output, checkpoint = output_dirs(spark, "quarantine_stream", target)
    source = source or table_path(tables_dir, "signal_log")
    start_quarantine_stream(spark, source, output, checkpoint, max_files_per_trigger).awaitTermination()
    return spark.read.parquet(output)


def start_publish_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    topic_partitions: int = TOPIC_PARTITIONS,
    dedupe_horizon: str | None = None,
    **when,
) -> StreamingQuery:
    """Publish every normalized event as a keyed JSON record.

    Each micro-batch is hash-partitioned by key into ``topic_partitions`` files
    and sorted by arrival within each, so a key's records have the same file
    number in every batch, in order.
    """
    use_rocksdb_state(spark)
    log = read_log_stream(spark, source, max_files_per_trigger, parse_parallelism=0)
    events = codec.decode(distinct_records(log, dedupe_horizon))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ordered = codec.by_device(batch, "did_key", topic_partitions)
        keyed.write_delta(codec.publish_normalized(ordered), target, batch_id, "topic")

    writer = codec.normalize(events).writeStream.foreachBatch(write_batch)
    return start(writer.option("checkpointLocation", checkpoint), **when)


def stream_publish_normalized(spark: SparkSession, tables_dir: str, target: str | None = None,
                              source: str | None = None, max_files_per_trigger: int | None = None,
                              topic_partitions: int = TOPIC_PARTITIONS) -> DataFrame:
    """Publish the log's normalized events until it is drained; returns the records."""
    root = target or new_output_dir(spark, "normalized_topic_stream")
    source = source or table_path(tables_dir, "signal_log")
    start_publish_stream(
        spark, source, root, f"{root}/_checkpoint", max_files_per_trigger, topic_partitions
    ).awaitTermination()
    return keyed.read_deltas(spark, root, keyed.RECORD_SCHEMA, "topic").drop("batch_id")


def stream_preview(spark: SparkSession, tables_dir: str, n: int = 10, source: str | None = None) -> DataFrame:
    """Peek at a live stream: collect ``n`` normalized records as they come
    and stop the query as soon as it has them (or the input is drained)."""
    name = f"preview_{uuid.uuid4().hex[:12]}"
    use_rocksdb_state(spark)
    # It stops after n records, so their ids are all it has to remember.
    log = read_log_stream(spark, source or table_path(tables_dir, "signal_log"), 1)
    events = codec.decode(log).dropDuplicates(_RECORD)
    query = (
        codec.normalize(events).limit(n).writeStream.format("memory").queryName(name)
        .outputMode("append").trigger(availableNow=True).start()
    )
    while query.isActive:
        if spark.table(name).count() >= n:
            query.stop()
            break
        query.awaitTermination(0.5)
    if query.exception():
        raise query.exception()
    return spark.table(name)


def start_compaction_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None, **when
) -> StreamingQuery:
    """Keep the newest whole record per key of the state topic.  A version with a
    smaller offset never replaces a newer one, whatever batch it arrives in."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        keyed.write_delta(newest_versions(batch), target, batch_id)

    writer = read_log_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(write_batch)
    return start(writer.option("checkpointLocation", checkpoint), **when)


def read_compacted(spark: SparkSession, target: str) -> DataFrame:
    """The newest state of every key, without deleted ones."""
    return parse_versions(newest_versions(keyed.read_deltas(spark, target, keyed.RECORD_SCHEMA).drop("batch_id")))


def stream_compact_changelog(spark: SparkSession, tables_dir: str, target: str | None = None,
                             source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Compact the state topic as a stream until it is drained; returns the newest
    whole state row per device."""
    root = target or new_output_dir(spark, "compact_stream")
    source = source or table_path(tables_dir, "state_changelog")
    start_compaction_stream(spark, source, root, f"{root}/_checkpoint", max_files_per_trigger).awaitTermination()
    return read_compacted(spark, root)
