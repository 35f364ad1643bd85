"""Latest-state jobs: building, rebuilding, merging and auditing the table
that holds one row per device with the latest value of each signal."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import SIGNALS, WIDER_SIGNALS, Signal, new_output_dir
from fleetpulse.functions.time import iso_instant, iso_millis, millis_instant
from fleetpulse.operators import codec
from fleetpulse.operators.state import (
    ARRIVAL,
    EVENT_TIME,
    DEFAULT_CHUNK_SECONDS,
    fold_latest,
    latest_by_signal,
    ranked,
    latest_state,
    order_columns,
    state_changelog,
    with_event_ts,
    with_readings,
)
from fleetpulse.plans.inputs import busy_device_widths, history_store, signal_log, state_store
from fleetpulse.sinks.tables import current_version, with_retries, write_table, write_version
from fleetpulse.sinks.topics import write_records
from fleetpulse.sources.log import state_schema

_SIGNAL_COLS = [s.column for s in SIGNALS]
_WIDE = ["soc", "speed", "ignition"]

# Default cut-off of the point-in-time reconstructions.
DEFAULT_AS_OF = "2026-03-15T00:00:00Z"


def _instant(value: str | dt.datetime):
    if isinstance(value, dt.datetime):
        return F.lit(value)
    return F.to_timestamp(F.lit(value))


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return codec.decode(signal_log(spark, tables_dir))


def _write_state(spark: SparkSession, states: DataFrame, target: str | None, job: str) -> DataFrame:
    target = target or new_output_dir(spark, job)
    return write_table(states, f"{target}/state")


def state_batch_build(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Latest value of every signal per device in arrival order, written as
    the state table, one row per device."""
    return _write_state(spark, latest_state(_decoded(spark, tables_dir), ARRIVAL), target, "state")


def state_batch_build_event_time(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Latest value of every signal per device where an older reading never
    replaces a newer one (event-time order), written as the state table."""
    return _write_state(spark, latest_state(_decoded(spark, tables_dir), EVENT_TIME), target, "state_event_time")


def state_replay_backfill(
    spark: SparkSession, tables_dir: str, target: str | None = None, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Rebuild the state from the earliest retained record of every log
    partition into a new target; an existing target is never touched.  To
    follow other ``signals``, rebuild with the new list."""
    target = target or new_output_dir(spark, "state_backfill")
    if current_version(spark, f"{target}/state") is not None:
        raise FileExistsError(f"{target}/state holds a table; a backfill writes a new target")
    return write_table(latest_state(_decoded(spark, tables_dir), ARRIVAL, signals=signals), f"{target}/state")


def state_signal_rollout(
    spark: SparkSession, tables_dir: str, target: str | None = None, signals: Sequence[Signal] = WIDER_SIGNALS
) -> DataFrame:
    """Bring the state collection to a new list of signals.

    The whole log is replayed with the new list.  A device in the log gets a new
    row; the stored rows of others keep their values, with nulls in columns that
    are new to them.  The result is a new target, and the stored one stays as it is.
    """
    columns = state_schema(signals)
    fresh = latest_state(_decoded(spark, tables_dir), ARRIVAL, signals=signals)
    fresh = fresh.select(*[F.col(field.name).cast(field.dataType) for field in columns])
    others = state_store(spark, tables_dir, signals).join(fresh.select("did"), "did", "left_anti")
    return _write_state(spark, fresh.unionByName(others), target, "state_rollout")


def lookup_state_from_log(spark: SparkSession, tables_dir: str, did: str = "7781") -> DataFrame:
    """Current state of one device computed straight from the raw log.

    Records whose JSON cannot mention the device are skipped before parsing:
    the did must appear verbatim, unless the text holds an escape.
    """
    log = signal_log(spark, tables_dir, spread=False)
    maybe = log.where(F.col("value").contains(did) | F.col("value").contains("\\"))
    events = codec.decode(maybe).where(F.col("did") == F.lit(did))
    return latest_state(events, ARRIVAL)


def latest_signal_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last valid reading of each known signal per device, in long form,
    with the record that supplied it."""
    return latest_by_signal(_decoded(spark, tables_dir))


def state_as_of_time(spark: SparkSession, tables_dir: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every device's event-time state over events that happened at or
    before ``as_of``."""
    events = with_event_ts(_decoded(spark, tables_dir)).where(F.col("event_ts") <= _instant(as_of))
    return latest_state(events.drop("event_ts"), EVENT_TIME)


def state_as_of_arrival(spark: SparkSession, tables_dir: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Device states as a job stopped at ``as_of`` (record time) had written
    them; the cut-off is pushed down to the log scan."""
    log = signal_log(spark, tables_dir).where(F.col("record_ts") <= _instant(as_of))
    return latest_state(codec.decode(log), ARRIVAL)


def state_ordering_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose signals differ between arrival order and event-time
    order, with both values of every signal.  Both states come from one
    aggregation over the log."""
    rows = with_event_ts(with_readings(_decoded(spark, tables_dir).where(F.col("did").isNotNull())))
    arrival, event = order_columns(ARRIVAL), order_columns(EVENT_TIME)
    aggs = []
    for c in _SIGNAL_COLS:
        aggs.append(F.max(ranked(F.col(c), arrival)).alias(f"{c}_arrival"))
        aggs.append(F.max(ranked(F.col(c), event)).alias(f"{c}_event"))
    folded = rows.groupBy("did").agg(*aggs)
    values = folded.select("did", *[F.col(f"{n}.v").alias(n) for n in folded.columns if n != "did"])
    differs = None
    for c in _SIGNAL_COLS:
        d = ~F.col(f"{c}_arrival").eqNullSafe(F.col(f"{c}_event"))
        differs = d if differs is None else differs | d
    return values.where(differs).select(
        "did", *[f"{c}_{o}" for c in _SIGNAL_COLS for o in ("arrival", "event")]
    )


def _log_rows_with_tier(decoded: DataFrame) -> DataFrame:
    rows = with_readings(decoded.where(F.col("did").isNotNull()))
    return rows.select(
        "did",
        F.lit(1).alias("tier"),
        "record_ts",
        "partition",
        "offset",
        "eventTime",
        *_SIGNAL_COLS,
        F.lit(None).cast("string").alias("stored_ingestion"),
    )


def _stored_rows_with_tier(stored: DataFrame) -> DataFrame:
    return stored.select(
        "did",
        F.lit(0).alias("tier"),
        F.lit(None).cast("timestamp").alias("record_ts"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        "eventTime",
        "odo",
        *[F.col(c) for c in _WIDE],
        F.col("ingestion_time").alias("stored_ingestion"),
    )


def state_incremental_merge(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Bring stored states up to date from the log.

    The stored row acts as the device's earliest event: each signal takes
    the last valid reading in the log, else the stored value.  Stored rows
    and log events are folded in one aggregation by device.
    """
    log_rows = _log_rows_with_tier(_decoded(spark, tables_dir)).select(
        "did", "tier", "record_ts", "partition", "offset", "eventTime", "odo",
        *[F.col(c).cast("bigint").alias(c) for c in _WIDE], "stored_ingestion",
    )
    both = _stored_rows_with_tier(state_store(spark, tables_dir)).unionByName(log_rows)
    folded = fold_latest(both, ["did"], ["tier", "record_ts", "partition", "offset"],
                         payload=("tier", "record_ts", "stored_ingestion"))
    merged = folded.select(
        "did",
        "eventTime",
        *_SIGNAL_COLS,
        F.when(F.col("_last.p_tier") == 1, iso_millis(F.col("_last.p_record_ts")))
        .otherwise(F.col("_last.p_stored_ingestion"))
        .alias("ingestion_time"),
    )
    return _write_state(spark, merged, target, "state_merge")


def _new_or_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: the state recomputed from the log (when the device has
    any decodable event) next to its stored row, from a single shuffle."""
    log_rows = _log_rows_with_tier(_decoded(spark, tables_dir))
    stored = state_store(spark, tables_dir)
    stored_rows = stored.select(
        "did",
        F.lit(0).alias("tier"),
        F.lit(None).cast("timestamp").alias("record_ts"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.lit(None).cast("string").alias("eventTime"),
        *[F.lit(None).cast("double" if c == "odo" else "int").alias(c) for c in _SIGNAL_COLS],
        F.lit(None).cast("string").alias("stored_ingestion"),
        F.struct(*[F.col(c).alias(f"s_{c}") for c in stored.columns]).alias("stored"),
    )
    log_rows = log_rows.withColumn("stored", F.lit(None).cast(stored_rows.schema["stored"].dataType))
    both = stored_rows.unionByName(log_rows)
    extra = [
        F.max(F.col("tier")).alias("has_log"),
        F.max(F.col("stored")).alias("stored"),
    ]
    return fold_latest(both, ["did"], ["tier", "record_ts", "partition", "offset"], extra=extra)


def state_sink_replace(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Upsert freshly computed states into the stored state collection,
    replacing whole rows by did; devices absent from the log keep their
    stored row.  The write is retried like the state sink retries."""
    folded = _new_or_stored(spark, tables_dir)
    fresh = F.col("has_log") == 1
    merged = folded.select(
        "did",
        F.when(fresh, F.col("eventTime")).otherwise(F.col("stored.s_eventTime")).alias("eventTime"),
        F.when(fresh, F.col("odo")).otherwise(F.col("stored.s_odo")).alias("odo"),
        *[F.when(fresh, F.col(c).cast("bigint")).otherwise(F.col(f"stored.s_{c}")).alias(c) for c in _WIDE],
        F.when(fresh, iso_millis(F.col("_last.p_record_ts")))
        .otherwise(F.col("stored.s_ingestion_time"))
        .alias("ingestion_time"),
    )
    target = target or new_output_dir(spark, "state_replace")
    path = with_retries(lambda: write_version(merged, f"{target}/state"))
    return spark.read.parquet(path)


def state_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare stored states with states recomputed from the log; flag
    devices missing on either side or differing in a signal or eventTime."""
    folded = _new_or_stored(spark, tables_dir)
    in_store = F.col("stored").isNotNull()
    in_log = F.col("has_log") == 1
    same = None
    for c in ["odo", *_WIDE]:
        eq = F.col(c).cast("double").eqNullSafe(F.col(f"stored.s_{c}").cast("double"))
        same = eq if same is None else same & eq
    same = same & F.col("eventTime").eqNullSafe(F.col("stored.s_eventTime"))
    return folded.select(
        "did",
        in_store.alias("in_store"),
        in_log.alias("in_log"),
        F.when(in_store & in_log, ~same).alias("differs"),
    )


def state_rebuild_from_history(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Recover the state table from stored history alone, ordering each
    device's documents by event time."""
    hist = history_store(spark, tables_dir).where(F.col("did").isNotNull())
    rows = with_readings(hist, name_col="sensor_name").withColumn(
        "t", F.coalesce(iso_instant(F.col("eventTime")), millis_instant(F.col("timestamp")))
    )
    folded = fold_latest(rows, ["did"], ["t", "timestamp", "dbIngestion_time", "sensor_name"],
                         payload=("dbIngestion_time",))
    states = folded.select(
        "did", "eventTime", *_SIGNAL_COLS, F.col("_last.p_dbIngestion_time").alias("ingestion_time")
    )
    return _write_state(spark, states, target, "state_rebuild")


def state_changelog_batch(spark: SparkSession, tables_dir: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """The device's state after each of its events in arrival order, other
    signals carried forward: the change stream of the state table."""
    log = signal_log(spark, tables_dir)
    widths = busy_device_widths(spark, tables_dir, chunk_seconds)
    return state_changelog(codec.decode(log), ARRIVAL, chunk_seconds=chunk_seconds, widths=widths)


def state_changelog_event_time(
    spark: SparkSession, tables_dir: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """The device's state after each event, where arrival decides which
    events are included and event time decides which reading wins."""
    log = signal_log(spark, tables_dir)
    widths = busy_device_widths(spark, tables_dir, chunk_seconds)
    return state_changelog(codec.decode(log), EVENT_TIME, chunk_seconds=chunk_seconds, widths=widths)


def publish_state_changelog(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Publish the state change stream as keyed JSON records: device id as
    key, the whole state row as value, grouped by device in arrival order."""
    target = target or new_output_dir(spark, "state_topic")
    log = signal_log(spark, tables_dir)
    changes = state_changelog(codec.decode(log), ARRIVAL, widths=busy_device_widths(spark, tables_dir), keep=["record_ts"])
    ordered = codec.by_device(codec.publish_state(changes, keep=["record_ts"]), "key")
    return spark.read.parquet(write_records(ordered.drop("record_ts"), f"{target}/topic"))
