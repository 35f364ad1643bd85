"""Erasing vehicles on request from everything that is stored."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.config import new_output_dir, table_path
from fleetpulse.operators.erasure import erase_documents, erase_records
from fleetpulse.sinks.tables import write_table

_ERASE = {
    "signal_log": erase_records,
    "history_store": erase_documents,
    "state_store": erase_documents,
    "state_changelog": erase_records,
}


def erase_vehicles(
    spark: SparkSession, tables_dir: str, dids: Sequence[str] = ("7781", "100007"), target: str | None = None
) -> DataFrame:
    """Write the log, the history, the states and the state topic anew without the
    given devices; returns the number of rows removed and kept for each.

    Each table becomes a new version below its name in ``target``, which readers take
    once it is complete, so a failed run is completed by running it again.  The old
    tables are left for the retention policy to delete.
    """
    root = target or new_output_dir(spark, "erasure")
    report = []
    for name, erase in _ERASE.items():
        table = spark.read.parquet(table_path(tables_dir, name))
        kept = write_table(erase(table, dids), f"{root}/{name}").count()
        report.append((name, table.count() - kept, kept))
    return spark.createDataFrame(report, "target string, removed long, kept long")
