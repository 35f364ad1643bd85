"""How an exported log is dealt out to tasks when it is read as a stream."""

from pyspark.sql import functions as F

from fleetpulse.sources.log import read_log_stream
from fleetpulse.streaming import ingest


def _tasks(spark, export: str, checkpoint: str) -> int:
    found = []
    stream = read_log_stream(spark, export).writeStream.option("checkpointLocation", checkpoint)
    stream.foreachBatch(lambda batch, _: found.append((batch.count(), batch.rdd.getNumPartitions()))).trigger(
        availableNow=True
    ).start().awaitTermination()
    (rows, tasks), = found
    assert rows == 40_000
    return tasks


def test_a_large_export_keeps_its_splits_and_a_small_one_is_spread(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    log = spark.range(40_000).select(
        F.lit("d").alias("key"), F.sha2(F.col("id").cast("string"), 512).alias("value"), F.lit(0).alias("partition"),
        F.col("id").alias("offset"), F.current_timestamp().alias("timestamp"),
    )
    log.coalesce(1).write.parquet(f"{scratch}/log.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert _tasks(spark, f"{scratch}/log.parquet", f"{scratch}/small") == cores
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(1_000_000 // cores))
        assert _tasks(spark, f"{scratch}/log.parquet", f"{scratch}/large") > cores
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_history_stream_keeps_no_parsed_batch(spark, scratch, monkeypatch):
    kept = []
    monkeypatch.setattr("pyspark.sql.classic.dataframe.DataFrame.persist", lambda df, *level: kept.append(df) or df)
    spark.createDataFrame(
        [("d", "no event", 0, 0, None)], "key string, value string, partition int, offset long, timestamp timestamp"
    ).write.parquet(f"{scratch}/log.parquet")
    ingest.start_history_stream(spark, f"{scratch}/log.parquet", f"{scratch}/t", f"{scratch}/c").awaitTermination()
    assert not kept
