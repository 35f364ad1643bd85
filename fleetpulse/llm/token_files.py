"""Token ids as Parquet files that can be read selectively.

Documents are written in ascending doc_id order.  Token ids are a list column
with dictionary encoding (a vocabulary has far fewer ids than 32 bits hold);
the other columns rise steadily and are delta encoded.  Small row groups and
pages with page indexes let a reader fetch the tokens of a few documents, or
the metadata of all of them, without touching the rest.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetpulse.config import new_output_dir
from fleetpulse.llm.word_codes import TextCodes, in_portions
from fleetpulse.llm.tables import documents

END_OF_DOCUMENT = 1
_PLAIN_COLUMNS = ("doc_id", "start_in_part", "n_tokens", "part")
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.block.size": 32 << 20,
    "parquet.page.size": 64 << 10,
    "parquet.dictionary.page.size": 1 << 20,
    **{f"parquet.enable.dictionary#{name}": "false" for name in _PLAIN_COLUMNS},
}


@lru_cache(maxsize=2)
def _codes(path: str) -> TextCodes:
    """The tokenizer of a file, loaded once in each worker."""
    # Spark already runs a worker on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: list[str]) -> list[list[int]]:
        return [found.ids for found in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    with open(path, encoding="utf-8") as file:
        return TextCodes(json.load(file), encode_words)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int = END_OF_DOCUMENT) -> None:
    """Encode every text and write ids and metadata below ``path``.

    ``tokens`` holds one row per document: doc_id, start_in_part, n_tokens,
    token_ids (its tokens, then ``end``) and part, the file's number.  ``parts``
    holds the number of tokens before each part.  Null and empty texts give
    ``end`` alone.  Null ids come first; rows of one id stay next to each other.
    The tokenizer must lower-case texts and find words by a pattern.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            done = 0
            for portion in in_portions(batch["text"].to_pylist()):
                ids, ends = _codes(tokenizer).encode_together(portion)
                ids = np.insert(ids, ends, end)
                ends += np.arange(1, len(ends) + 1)
                offsets = np.concatenate([[0], ends])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(done, len(portion)),
                        pa.array(before + offsets[:-1]),
                        pa.array(np.diff(offsets)),
                        pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(ids)),
                    ],
                    names=["doc_id", "start_in_part", "n_tokens", "token_ids"],
                )
                done += len(portion)
                before += int(ends[-1])

    spark = docs.sparkSession
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(encoded, "doc_id long, start_in_part long, n_tokens long, token_ids array<int>")
        .withColumn("part", F.spark_partition_id())
        .write.options(**LAYOUT)
        .parquet(f"{path}/tokens")
    )
    # One row per file written; only two narrow columns of the files are read.
    parts = spark.read.parquet(f"{path}/tokens").groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    parts.select("part", (F.sum("part_tokens").over(Window.orderBy("part")) - F.col("part_tokens")).alias("before")).write.parquet(
        f"{path}/parts"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents written by ``write_tokens``: doc_id, start (tokens of all
    documents before it), n_tokens, token_ids.  Filters on doc_id and the
    choice of columns reach the files."""
    parts = spark.read.parquet(f"{path}/parts")
    return (
        spark.read.parquet(f"{path}/tokens")
        .join(parts, "part")
        .select("doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens", "token_ids")
    )


def ids_crc32(ids: pd.Series) -> pd.Series:
    """Unsigned CRC-32 of token ids as little-endian 32-bit integers."""
    return ids.map(lambda found: zlib.crc32(np.asarray(found, dtype="<u4").tobytes())).astype("int64")


def tokenize_to_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the token files, with a checksum of its ids."""
    path = new_output_dir(spark, "token_files")
    write_tokens(documents(spark, tables_dir), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.pandas_udf(ids_crc32, "long")("token_ids").alias("ids_crc32"))
