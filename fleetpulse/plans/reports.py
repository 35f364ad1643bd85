"""Reports on the fleet and on the service, from the raw log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import codec, latency, usage
from fleetpulse.plans.inputs import signal_log


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return usage.kept_readings(codec.decode(signal_log(spark, tables_dir)))


def vehicle_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's trips from ignition on to ignition off."""
    return usage.trips(_readings(spark, tables_dir))


def vehicle_daily_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance, top speed, lowest charge and events per vehicle and day."""
    return usage.daily_usage(_readings(spark, tables_dir))


def charging_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vehicle's charging sessions, with charge levels and odometer."""
    return usage.charging_sessions(_readings(spark, tables_dir))


def fault_freeze_frames(spark: SparkSession, tables_dir: str, faults: Sequence[str] = ("fault_code",)) -> DataFrame:
    """The combined state of a vehicle at each fault that it reported, for diagnosis."""
    return usage.freeze_frames(_readings(spark, tables_dir), faults)


def vehicle_utilisation(
    spark: SparkSession,
    tables_dir: str,
    first_day: dt.date | None = dt.date(2026, 3, 2),
    last_day: dt.date | None = dt.date(2026, 3, 29),
) -> DataFrame:
    """Hours of driving, idling and parking per vehicle and day of a period."""
    return usage.utilisation(_readings(spark, tables_dir), first_day, last_day)


def delivery_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long events take to be received and to reach the log, per day and signal."""
    events = codec.decode(signal_log(spark, tables_dir)).dropDuplicates(["partition", "offset"])
    return latency.latency_report(latency.delivery_delays(events))
