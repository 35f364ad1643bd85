"""Loading the exported tables a job reads, by name, from a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.config import SIGNALS, Signal, table_path
from fleetpulse.operators.state import DEFAULT_CHUNK_SECONDS, chunk_widths
from fleetpulse.sources.log import read_history, read_log, read_readings, read_state


def spread_to_cores(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer splits than the cluster has cores.

    Decoding JSON is the CPU-heavy step of every job; an export written as a
    few large row groups would otherwise be parsed by a few tasks.  A large
    input already has a split per core or more and is left as read.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def signal_log(spark: SparkSession, tables_dir: str, spread: bool = True) -> DataFrame:
    """The raw event log export (envelope rows, record time as ``record_ts``)."""
    log = read_log(spark, table_path(tables_dir, "signal_log"))
    return spread_to_cores(log) if spread else log


def state_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported state topic (envelope rows, record time as ``record_ts``)."""
    return read_log(spark, table_path(tables_dir, "state_changelog"))


def history_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored history collection."""
    return read_history(spark, table_path(tables_dir, "history_store"))


def state_store(spark: SparkSession, tables_dir: str, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """The stored latest-state collection."""
    return read_state(spark, table_path(tables_dir, "state_store"), signals)


def device_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulator readings waiting to be published as events."""
    return read_readings(spark, table_path(tables_dir, "device_readings"))


def busy_device_widths(
    spark: SparkSession, tables_dir: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Change-log chunk widths of busy devices by period, counted from the key and
    record time columns of the plain scan: no JSON parse."""
    return chunk_widths(signal_log(spark, tables_dir, spread=False), chunk_seconds=chunk_seconds)
