"""Continuous per-event state: after every event, its device's full state row.

An event can arrive in a later micro-batch than events that follow it, for
example when log partitions are read at different speeds.  The devices that a
micro-batch touches are therefore worked out anew from its earliest event on,
with the same windows as the batch job.  Rows that changed are written again;
readers take the newest version of each.

Each batch stores its events and, for every device and hour, what they add to the
device's state.  A batch reads the events from the hour of its earliest one on,
and the totals of the hours before.  Every ``FOLD_EVERY`` batches these totals are
folded into one row per device, so what a batch reads does not grow with the log.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.config import SIGNALS, TOPIC_PARTITIONS, Signal, new_output_dir, table_path
from fleetpulse.operators import codec
from fleetpulse.operators.state import (
    ARRIVAL,
    DEFAULT_CHUNK_ROWS,
    EVENT_TIME,
    chunk_widths,
    state_changelog,
    state_totals,
)
from fleetpulse.sources.log import read_log_stream
from fleetpulse.streaming import keyed
from fleetpulse.streaming.trigger import start

EVENTS, TOTALS, CHANGES, TOPIC = "events", "totals", "changes", "topic"
# Totals of earlier hours are folded into one row per device every so many batches.
FOLDED, FOLD_EVERY = "folded_totals", 16
_FOLD_NAME = re.compile(r"-upto(\d+)-before(-?\d+)$")
_HOUR, _DAY = 3600, 86400
_EVENT_SCHEMA = (
    "partition int, offset bigint, record_ts timestamp, did string, timestamp bigint, name string, "
    "value_type string, float_value double, string_value string, int_value string, eventTime string, receivedTime string"
)


def _change_schema(signals: Sequence[Signal]) -> T.StructType:
    readings = "".join(f"{s.column} {s.kind}, " for s in signals)
    return T.StructType.fromDDL(
        f"partition int, offset bigint, did string, eventTime string, {readings}ingestion_time string"
    )


def _hour(at: Column) -> Column:
    """Hours from the epoch to an instant."""
    return F.floor(F.unix_seconds(at) / _HOUR)


def events_since(spark: SparkSession, target: str, number: int, hour: int) -> DataFrame:
    """Stored events of the batches up to ``number``, from an hour of record time on."""
    schema = T.StructType.fromDDL(_EVENT_SCHEMA)
    return keyed.read_deltas(spark, target, schema, EVENTS, until=number, from_hour=hour).where(
        _hour(F.col("record_ts")) >= hour
    )


def totals_before(spark: SparkSession, target: str, number: int, hour: int, schema: T.StructType) -> DataFrame:
    """Each device's totals over the events before an hour, from the batches up to
    ``number``: the newest folded ones that end by then, and what they lack."""
    measures = [name for name in schema.fieldNames() if name not in ("did", "hour")]
    folded, upto, end = None, -1, 0
    for path in keyed.newest_first(spark, f"{target}/{FOLDED}"):
        found = _FOLD_NAME.search(path)
        if int(found[1]) <= number and int(found[2]) <= hour:
            folded, upto, end = path, int(found[1]), int(found[2])
            break
    later = keyed.read_deltas(spark, target, schema, TOTALS, after=upto, until=number, before_hour=hour)
    parts = later.where(F.col("hour") < hour)
    if folded:
        older = keyed.read_deltas(spark, target, schema, TOTALS, until=upto, from_hour=end, before_hour=hour)
        parts = parts.unionByName(older.where(F.col("hour").between(end, hour - 1)))
        parts = parts.select("did", *measures).unionByName(spark.read.parquet(folded).select("did", *measures))
    return parts.groupBy("did").agg(*[F.max(name).alias(name) for name in measures])


def start_changelog_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    order: str = ARRIVAL,
    publish: bool = False,
    signals: Sequence[Signal] = SIGNALS,
    available_now: bool = True,
    interval: str = "10 seconds",
) -> StreamingQuery:
    """Write, for every event, its device's full state row with the other
    signals carried forward, whatever micro-batches the events come in.

    ``order`` decides which event supplies each reading.  With ``publish``,
    changed states are written as JSON records keyed by device, each device's
    last record of a batch being its current state.  Read the results with
    ``read_changes`` and ``read_published``.  The stream ends once the log is
    drained, or goes on every ``interval`` unless ``available_now``.  A target
    belongs to one stream.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        first, last, count = batch.agg(
            F.min("record_ts").cast("long"), F.max("record_ts").cast("long"), F.count("*")
        ).first()
        if first is None:
            return
        hours = (first // _HOUR, last // _HOUR)
        number = keyed.write_delta(
            codec.decode(batch).where(F.col("did").isNotNull()), target, batch_id, EVENTS, hours=hours
        )
        known = events_since(session, target, number, hours[0])
        new = known.where(F.col("batch_id") == number)
        totals = state_totals(new, [_hour(F.col("record_ts")).alias("hour")], order, signals)
        keyed.write_delta(totals, target, batch_id, TOTALS, hours=hours)
        carried = totals_before(session, target, number, hours[0], totals.schema)
        if (number + 1) % FOLD_EVERY == 0:
            carried = keyed.write_folded(carried, f"{target}/{FOLDED}", f"-upto{number}-before{hours[0]}")
        devices = new.select("did").distinct()
        older = known.where(F.col("batch_id") != number).join(devices, "did", "left_semi")
        widths = None
        if count > DEFAULT_CHUNK_ROWS:  # a smaller batch cannot overfill one device's day
            widths = chunk_widths(new.select(F.col("did").alias("key"), "record_ts"), DEFAULT_CHUNK_ROWS, _DAY)
        changes = state_changelog(
            new.withColumn("is_new", F.lit(True)).unionByName(older.withColumn("is_new", F.lit(False))),
            order,
            signals=signals,
            chunk_seconds=_DAY,
            widths=widths,
            keep=["record_ts"],
            carried=carried.join(devices, "did", "left_semi"),
            since="is_new",
        )
        if publish:
            ordered = codec.by_device(codec.publish_state(changes, ["record_ts"], signals), "key", TOPIC_PARTITIONS)
            keyed.write_delta(ordered.drop("record_ts"), target, batch_id, TOPIC)
        else:
            keyed.write_delta(changes.drop("record_ts"), target, batch_id, CHANGES)

    writer = (
        read_log_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
    )
    return start(writer, available_now, interval)


def _newest(spark: SparkSession, target: str, schema: T.StructType, part: str) -> DataFrame:
    """The row of the latest micro-batch for each log record.  A batch has one row for
    each record, so a table of a single batch is read without a shuffle."""
    last = keyed.last_batch(spark, target, part)
    rows = keyed.read_deltas(spark, target, schema, part, until=last)
    if last <= 0:
        return rows.drop("batch_id")
    columns = [name for name in rows.columns if name != "batch_id"]
    newest = rows.groupBy("partition", "offset").agg(F.max_by(F.struct(*columns), "batch_id").alias("row"))
    return newest.select("row.*")


def read_changes(spark: SparkSession, target: str, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Every device's state after each of its events so far."""
    return _newest(spark, target, _change_schema(signals), CHANGES)


def read_published(spark: SparkSession, target: str) -> DataFrame:
    """The newest published record of each event: key, value, partition, offset."""
    return _newest(spark, target, keyed.RECORD_SCHEMA, TOPIC)


def _drain(spark, tables_dir, target, source, max_files_per_trigger, **options) -> str:
    target = target or new_output_dir(spark, "changelog_stream")
    start_changelog_stream(
        spark, source or table_path(tables_dir, "signal_log"), target, f"{target}/_checkpoint", max_files_per_trigger, **options
    ).awaitTermination()
    return target


def stream_state_changelog(
    spark: SparkSession, tables_dir: str, target: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the per-event state stream until the log is drained."""
    return read_changes(spark, _drain(spark, tables_dir, target, source, max_files_per_trigger))


def stream_state_changelog_event_time(
    spark: SparkSession, tables_dir: str, target: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the per-event event-time state stream until the log is drained."""
    return read_changes(spark, _drain(spark, tables_dir, target, source, max_files_per_trigger, order=EVENT_TIME))


def stream_publish_state(
    spark: SparkSession, tables_dir: str, target: str | None = None,
    source: str | None = None, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Publish each change of a device's state as a keyed JSON record while
    the log streams in, until it is drained."""
    return read_published(spark, _drain(spark, tables_dir, target, source, max_files_per_trigger, publish=True))
