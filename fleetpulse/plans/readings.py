"""Publishing simulator readings as one-signal events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import codec
from fleetpulse.plans.inputs import device_readings


def encode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyed JSON event per reading, for the signal its metric names."""
    return codec.encode(device_readings(spark, tables_dir))


def encode_readings_all_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyed JSON event per reading and signal with a value."""
    return codec.encode_all_signals(device_readings(spark, tables_dir))
