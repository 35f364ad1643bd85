"""Readers for the keyed event log and the stored collections.

The log arrives as envelope rows (key, value, partition, offset, timestamp),
the shape Spark's Kafka source gives once key and value are cast to text.
A file export of the log and a live topic therefore share every downstream
transform.  Schemas are always declared, never inferred.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.config import SIGNALS, Signal

ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("did", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("sensor_name", T.StringType()),
        T.StructField("value_type", T.StringType()),
        T.StructField("string_value", T.StringType()),
        T.StructField("int_value", T.StringType()),
        T.StructField("float_value", T.DoubleType()),
        T.StructField("eventTime", T.StringType()),
        T.StructField("receivedTime", T.StringType()),
        T.StructField("dbIngestion_time", T.StringType()),
    ]
)


def state_schema(signals: Sequence[Signal] = SIGNALS) -> T.StructType:
    """Columns of a stored state: one for each signal, integers as BIGINT."""
    kinds = {"double": T.DoubleType(), "int": T.LongType(), "string": T.StringType()}
    readings = [T.StructField(s.column, kinds[s.kind]) for s in signals]
    text = [T.StructField(name, T.StringType()) for name in ("did", "eventTime", "ingestion_time")]
    return T.StructType([*text[:2], *readings, text[2]])


STORED_STATE_SCHEMA = state_schema()

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("did", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("metric_type", T.StringType()),
        T.StructField("odo", T.DoubleType()),
        T.StructField("soc", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("ignition", T.IntegerType()),
        T.StructField("received_ms", T.LongType()),
    ]
)


def envelope(raw: DataFrame) -> DataFrame:
    """Rename the log's record time so it cannot clash with the payload's
    own timestamp field."""
    return raw.select(
        "key", "value", "partition", "offset", F.col("timestamp").alias("record_ts")
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported log (Parquet envelope rows) as a batch."""
    return envelope(spark.read.schema(ENVELOPE_SCHEMA).parquet(path))


def _splits(spark: SparkSession, path: str) -> int:
    """Tasks that a scan of an exported log takes; 0 if it is not there yet."""
    try:
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(path).rdd.getNumPartitions()
    except AnalysisException:
        return 0


def read_log_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
    parse_parallelism: int | None = None,
) -> DataFrame:
    """Read a folder of envelope files as an unbounded stream.

    New files dropped into the folder become new micro-batches; a restarted
    query resumes after the files its checkpoint has already committed.  A
    single export can also be named, in which case it is read as one batch.  If its
    splits keep no more than half of the cluster's cores busy, it is spread over all,
    unless ``parse_parallelism`` says otherwise; a larger one is left as read, so that
    no task gets more as the log grows.  With ``parse_parallelism`` every
    micro-batch is dealt round-robin over that many tasks before decoding; 0 leaves
    it as read, for jobs that shuffle the raw records themselves.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path.endswith(".parquet"):
        # The file source watches folders; a one-file glob makes it read a
        # single exported file as its only input.
        path = path[:-1] + "[t]"
        cores = spark.sparkContext.defaultParallelism
        if parse_parallelism is None and 2 * _splits(spark, path) <= cores:
            parse_parallelism = cores
    stream = envelope(reader.parquet(path))
    return stream.repartition(parse_parallelism) if parse_parallelism else stream


def read_log_from_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    stream: bool = True,
    min_partitions: int | None = None,
) -> DataFrame:
    """Read a live topic into the same envelope, from its earliest offsets.

    ``min_partitions`` splits large topic partitions into more tasks, so a
    topic with few partitions is still decoded by many cores.  Needs the
    Kafka connector on the classpath; the file readers above are the tested
    path.
    """
    reader = (spark.readStream if stream else spark.read).format("kafka")
    reader = (
        reader.option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    raw = reader.load()
    return envelope(
        raw.select(
            F.col("key").cast("string").alias("key"),
            F.col("value").cast("string").alias("value"),
            "partition",
            "offset",
            "timestamp",
        )
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored history collection."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(path)


def read_state(spark: SparkSession, path: str, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Read a stored latest-state collection; signals it lacks are null."""
    return spark.read.schema(state_schema(signals)).parquet(path)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """Read simulator readings that are to be published as events."""
    return spark.read.schema(READINGS_SCHEMA).parquet(path)
