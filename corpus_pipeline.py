"""Cleans a corpus and turns it into token ids.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with unchanged columns; the last returns token ids.  ``run`` stores the result
of every stage in the shared folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.llm import bpe, line_rules, quality_model, shingle_join, source_mix
from fleetpulse.llm.labelled import quality_labels
from fleetpulse.llm.tables import documents, n_words, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_model.keep_good(docs, quality_labels(spark, tables_dir))


def keep_content(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate.  The
    rules learn from all documents, as few bad examples are left in ``docs``."""
    return line_rules.keep_content(docs, quality_labels(spark, tables_dir), documents(spark, tables_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return shingle_join.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents so that the sources reach their weights."""
    return source_mix.repeat_documents(docs, n_words("text"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return bpe.encode_texts(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_content),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus")
    return docs
