"""Publishing keyed records (string key, JSON value) to a topic or a folder.

Spark's Kafka sink takes ``key`` and ``value`` columns; the same DataFrames
written as Parquet give a replayable folder of records, which is what the
file-based readers of this package consume.  The Kafka writers need the
Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.sinks.tables import write_version


def write_records(records: DataFrame, path: str) -> str:
    """Write keyed records as a new Parquet version below ``path``; returns
    the version's location."""
    return write_version(records, path)


def write_to_kafka(records: DataFrame, servers: str, topic: str) -> None:
    """Send keyed records to a Kafka topic in one batch job.

    Records with the same key land in the same topic partition (Kafka's
    default partitioner hashes the key), so a device's records stay in order.
    """
    (
        records.selectExpr("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def stream_to_kafka(records: DataFrame, servers: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Continuously send a stream of keyed records to a Kafka topic."""
    return (
        records.selectExpr("key", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
