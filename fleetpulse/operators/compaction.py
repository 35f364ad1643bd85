"""Log compaction of a keyed changelog: the newest whole value per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.operators.codec import STATE_DOCUMENT_FIELDS, read_documents


def newest_versions(records: DataFrame) -> DataFrame:
    """The newest record per key: greatest (offset, partition) wins.

    Works on a batch or, as a streaming aggregation, across micro-batches;
    copies of a record and late older versions cannot displace it.
    """
    newest = records.groupBy("key").agg(F.max(F.struct("offset", "partition", "value")).alias("n"))
    return newest.select(
        "key",
        F.col("n.partition").alias("partition"),
        F.col("n.offset").alias("offset"),
        F.col("n.value").alias("value"),
    )


def parse_versions(versions: DataFrame, fields=STATE_DOCUMENT_FIELDS) -> DataFrame:
    """Drop deleted keys (null value) and read the value's fields by name;
    older versions are never merged in field by field."""
    return read_documents(versions.where(F.col("value").isNotNull()), fields, keep_all=True)


def compact(records: DataFrame) -> DataFrame:
    """Newest whole row per key of a state changelog, deletions honoured."""
    return parse_versions(newest_versions(records))
