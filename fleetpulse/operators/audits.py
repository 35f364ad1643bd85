"""Audits of the raw log: late events, redeliveries and devices whose
records cannot be ordered by offsets alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import SIGNALS
from fleetpulse.operators.state import (
    DEFAULT_CHUNK_SECONDS,
    distinct_records,
    running_max,
    with_chunks,
    with_event_ts,
    with_readings,
)

_PAYLOAD = ("did", "timestamp", "name", "value_type", "float_value", "string_value", "int_value", "eventTime", "receivedTime")


def late_events(
    events: DataFrame,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    widths: DataFrame | None = None,
    has_copies: bool = True,
) -> DataFrame:
    """Events that arrived after an event of the same device and signal name
    with a strictly greater event instant.

    The newest earlier instant is a running maximum over arrival order,
    computed per time chunk of the record time so that a busy device is
    spread over many tasks; ``widths`` narrows the chunks of busy devices,
    and ``has_copies=False`` declares record ids unique (saving a shuffle).
    """
    rows = with_event_ts(events.where(F.col("did").isNotNull())).select(
        "partition",
        "offset",
        "record_ts",
        "did",
        "name",
        "event_ts",
        F.coalesce(F.col("name"), F.lit("")).alias("_name"),
        F.col("name").isNull().alias("_name_null"),
    )
    rows = with_chunks(rows, chunk_seconds, widths)
    keys = ["did", "_name", "_name_null"]
    rows = distinct_records(rows, [*keys, "_chunk"], has_copies)
    scanned = running_max(
        rows,
        keys,
        ["record_ts", "partition", "offset"],
        "_chunk",
        {"newest_before": F.col("event_ts")},
        include_current=False,
    )
    late = scanned.where(F.col("newest_before") > F.col("event_ts"))
    lag_us = F.unix_micros(F.col("newest_before")) - F.unix_micros(F.col("event_ts"))
    return late.select(
        "partition",
        "offset",
        "did",
        "name",
        "event_ts",
        "newest_before",
        F.floor(lag_us / F.lit(1000)).cast("bigint").alias("lag_ms"),
    )


def redeliveries(events: DataFrame) -> DataFrame:
    """Business keys delivered more than once, with how many deliveries and
    how many distinct payloads each has, and when they were appended.

    Copies of one record are collapsed first (partial aggregation absorbs a
    record copied many times); then deliveries are counted per key.
    """
    keys = ["did", "name", "timestamp"]
    payload = F.struct(*[F.col(c) for c in _PAYLOAD])
    records = events.groupBy(*keys, "partition", "offset").agg(
        F.max(payload).alias("payload"), F.max("record_ts").alias("record_ts")
    )
    per_key = records.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct(F.col("payload")).alias("payloads"),
        F.min("record_ts").alias("first_record_ts"),
        F.max("record_ts").alias("last_record_ts"),
    )
    return per_key.where(F.col("deliveries") > 1)


def partition_spread(events: DataFrame) -> DataFrame:
    """Devices whose records lie in several log partitions or carry a
    missing or different record key, so offsets alone cannot order them.

    ``events`` must carry the envelope ``key`` beside the decoded did.
    """
    records = events.where(F.col("did").isNotNull()).groupBy("did", "partition", "offset").agg(
        F.max(F.struct(F.col("key").isNull().alias("keyless"), F.col("key").alias("key"))).alias("k")
    )
    per_device = records.groupBy("did").agg(
        F.count_distinct("partition").alias("partitions"),
        F.sum(F.when(F.col("k.key").isNull(), 1).otherwise(0)).cast("bigint").alias("keyless"),
        F.sum(F.when(F.col("k.key").isNotNull() & (F.col("k.key") != F.col("did")), 1).otherwise(0))
        .cast("bigint")
        .alias("mismatched"),
        F.count(F.lit(1)).alias("records"),
    )
    return per_device.where((F.col("partitions") > 1) | (F.col("keyless") > 0) | (F.col("mismatched") > 0))


def silent_signals(events: DataFrame, threshold_ms: int, signals=None) -> DataFrame:
    """Signals a device stopped reporting: the last valid reading of the
    signal is more than ``threshold_ms`` older (by event time) than the
    device's latest event of any name.

    One aggregation by device collects both instants for every signal, so
    the audit shuffles once, with partial aggregation before the shuffle.
    """
    signals = signals or SIGNALS
    rows = with_event_ts(with_readings(events.where(F.col("did").isNotNull()), signals=signals))
    per_device = rows.groupBy("did").agg(
        F.max("event_ts").alias("device_last_ts"),
        *[F.max(F.when(F.col(s.column).isNotNull(), F.col("event_ts"))).alias(s.column) for s in signals],
    )
    long_form = per_device.select(
        "did",
        "device_last_ts",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s.name).alias("sensor_name"), F.col(s.column).alias("last_reading_ts"))
                    for s in signals
                ]
            )
        ),
    )
    silent_us = F.unix_micros("device_last_ts") - F.unix_micros("last_reading_ts")
    return long_form.where(F.col("last_reading_ts").isNotNull()).select(
        "did",
        "sensor_name",
        "last_reading_ts",
        "device_last_ts",
        F.floor(silent_us / F.lit(1000)).cast("bigint").alias("silent_ms"),
    ).where(F.col("silent_ms") > F.lit(threshold_ms))
