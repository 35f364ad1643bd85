"""Input columns and stored intermediate tables of the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import new_output_dir, table_path

# Runs of characters other than space, tab, line feed, vertical tab, form feed
# and carriage return are words.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus: one row per document (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result to the cluster's shared folder and read it
    back, so that later steps neither repeat its work nor depend on executors
    that may be lost."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def n_words(text) -> F.Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
