"""Bounded samples of labelled documents, to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import table_path

FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def quality_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """doc_id and quality (1 good, 0 bad) of the labelled documents."""
    return spark.read.parquet(table_path(tables_dir, "labels")).select("doc_id", "quality")


def training_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Texts and quality of at most ``rows`` labelled documents outside the
    held-out fold, chosen by hash of their ids."""
    usable = labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
