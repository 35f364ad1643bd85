"""Deals records into shuffled shards of equal row counts with a two-pass
external shuffle.

Pass one scatters the records uniformly into buckets that fit in memory, by a
seeded hash of the whole record.  Pass two shuffles each bucket in memory with
Spark's ``shuffle`` function, which is a Fisher-Yates shuffle, and lays the
buckets end to end.  Cutting that line into equal pieces gives the shards, so a
shard consists of whole buckets but for its ends and can be written as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.config import new_output_dir
from fleetpulse.llm.tables import documents

BUCKET_BYTES = 32 << 20
ROW_BYTES = 8


def record_size(text: Column) -> Column:
    """Bytes a document takes in a shard: its UTF-8 text (null: none) and its id."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def shuffle_into_shards(
    records: DataFrame, n_shards: int, size: Column, seed: int = 17, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Put every record into one of ``n_shards`` shards, in random order.

    Returns ``shard`` (0 to n_shards - 1), ``slot`` (position in the shard,
    without gaps from 0) and ``record``, a struct of all input columns, so no
    column name can clash.  Shards differ by at most one row.  ``size`` gives a
    record's bytes and decides only how many buckets there are.

    Nulls, empty texts and repeated ids are records like any others.  Rows that
    differ in no column share a bucket.  An empty table gives no rows.  The same
    rows, seed and partition settings give the same order.
    """
    total = records.agg(F.coalesce(F.sum(size), F.lit(0)).alias("bytes")).first()["bytes"]
    n_buckets = max(n_shards, -(-total // bucket_bytes))
    hashed = [f.name for f in records.schema.fields if isinstance(f.dataType, T.AtomicType)]
    scattered = records.select(
        F.xxhash64(F.lit(seed), *[F.col(f"`{name}`") for name in hashed]).alias("mark"),
        F.struct("*").alias("record"),
    ).withColumn("bucket", F.pmod("mark", F.lit(n_buckets)))

    # One row per bucket: about one for each 32 MB of input.
    line = Window.orderBy("bucket")
    starts = (
        scattered.groupBy("bucket")
        .agg(F.count("*").alias("rows"))
        .select(
            F.col("bucket").alias("at"),
            (F.sum("rows").over(line) - F.col("rows")).alias("start"),
            F.sum("rows").over(Window.partitionBy()).alias("total"),
        )
    )
    buckets = (
        scattered.repartitionByRange(n_buckets, "bucket")
        .sortWithinPartitions("bucket", "mark")
        .groupBy("bucket")
        .agg(F.collect_list("record").alias("records"))
        .select("bucket", F.shuffle("records", seed).alias("records"))
    )
    # Shard s holds the positions p with floor(p * n_shards / total) = s.
    return (
        buckets.join(starts, F.col("bucket") == F.col("at"))
        .select("start", "total", F.posexplode("records").alias("i", "record"))
        .withColumn("position", F.col("start") + F.col("i"))
        .withColumn("shard", F.expr(f"int(position * {n_shards} div total)"))
        .select(
            "shard",
            F.expr(f"position - (shard * total + {n_shards - 1}) div {n_shards}").alias("slot"),
            "record",
        )
    )


def write_shards(shards: DataFrame, path: str) -> DataFrame:
    """Write the records to one folder per shard, in slot order within each file, and
    return them as read from there: slot, record and shard."""
    written = shards.select("slot", "record", "shard")
    written.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return shards.sparkSession.read.schema(written.schema).parquet(path)


def shard_documents(spark: SparkSession, tables_dir: str, n_shards: int = 24) -> DataFrame:
    """Write all documents to shards; returns each one's shard and slot, with its
    size and checksum, from the files."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    shards = shuffle_into_shards(docs, n_shards, record_size(F.col("text")))
    text = F.coalesce(F.col("record.text"), F.lit(""))
    return write_shards(shards, new_output_dir(spark, "shards")).select(
        "record.doc_id",
        record_size(F.col("record.text")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
