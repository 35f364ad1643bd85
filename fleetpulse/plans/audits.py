"""Audit jobs over the raw log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.operators import audits, codec
from fleetpulse.operators.state import DEFAULT_CHUNK_SECONDS
from fleetpulse.plans.inputs import busy_device_widths, signal_log


def late_event_audit(spark: SparkSession, tables_dir: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Events that arrived after a newer event (by event time) of the same
    device and signal, with how far behind they were."""
    log = signal_log(spark, tables_dir)
    return audits.late_events(codec.decode(log), chunk_seconds, busy_device_widths(spark, tables_dir, chunk_seconds))


def redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business keys delivered more than once, flagging differing payloads."""
    return audits.redeliveries(codec.decode(signal_log(spark, tables_dir)))


def device_partition_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices spread over several log partitions or with keyless or
    mismatched records."""
    parsed = codec.parse(signal_log(spark, tables_dir)).where(F.col("reason").isNull())
    events = parsed.select("key", "partition", "offset", "did")
    return audits.partition_spread(events)


# Default silence that flags a signal: one day.
DEFAULT_SILENCE_MS = 86_400_000


def signal_silence_audit(spark: SparkSession, tables_dir: str, threshold_ms: int = DEFAULT_SILENCE_MS) -> DataFrame:
    """Signals each device stopped reporting: last valid reading more than
    ``threshold_ms`` before the device's latest event (event time)."""
    return audits.silent_signals(codec.decode(signal_log(spark, tables_dir)), threshold_ms)

