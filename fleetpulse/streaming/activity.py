"""Hourly figures of the fleet, kept current while the log streams in.

Each micro-batch stores the events it holds, once each, by the hour in which they
happened.  Readers count over all batches, so late events correct past hours and
redelivered ones change nothing, whatever batch they come in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.config import new_output_dir, table_path
from fleetpulse.operators import codec
from fleetpulse.operators.state import with_event_ts, with_readings
from fleetpulse.sources.log import read_log_stream
from fleetpulse.streaming import keyed
from fleetpulse.streaming.trigger import start

_HOUR_MICROS = 3_600_000_000
_EVENT = ["hour", "did", "name", "timestamp"]
ACTIVITY_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("did", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("speed", T.IntegerType()),
    ]
)


def events_by_hour(events: DataFrame) -> DataFrame:
    """Every event of a known device once for each UTC hour in which it happened,
    with its greatest speed reading."""
    rows = with_event_ts(with_readings(events.where(F.col("did").isNotNull())))
    at = F.unix_micros("event_ts")
    hour = F.timestamp_micros(at - F.pmod(at, F.lit(_HOUR_MICROS)))
    return rows.withColumn("hour", hour).groupBy(*_EVENT).agg(F.max("speed").alias("speed"))


def hourly_figures(by_hour: DataFrame) -> DataFrame:
    """Vehicles that reported and that moved, events and top speed of each hour.

    Everything is counted in steps, so no hour or device is ever in one task.
    """
    once = by_hour.groupBy(*_EVENT).agg(F.max("speed").alias("speed"))
    vehicles = once.groupBy("hour", "did").agg(F.count("*").alias("events"), F.max("speed").alias("speed"))
    return vehicles.groupBy("hour").agg(
        F.count("*").alias("vehicles"),
        F.count_if(F.col("speed") > 0).alias("moving"),
        F.sum("events").alias("events"),
        F.max("speed").alias("max_speed"),
    )


def start_activity_stream(
    spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None, **when
) -> StreamingQuery:
    """Store each micro-batch's events by hour; ``when`` says how long the stream
    runs (see ``trigger.start``)."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        keyed.write_delta(events_by_hour(batch), target, batch_id)

    events = codec.decode(read_log_stream(spark, source, max_files_per_trigger))
    return start(events.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint), **when)


def read_activity(spark: SparkSession, target: str) -> DataFrame:
    """The figures as of the last finished micro-batch.  A filter on ``hour`` reaches
    the files, so a view of the last hours skips what is older."""
    return hourly_figures(keyed.read_deltas(spark, target, ACTIVITY_SCHEMA))


def stream_fleet_activity(spark: SparkSession, tables_dir: str, target: str | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the log until it is drained; returns the figures of every hour."""
    root = target or new_output_dir(spark, "fleet_activity")
    source = source or table_path(tables_dir, "signal_log")
    start_activity_stream(spark, source, root, f"{root}/_checkpoint", max_files_per_trigger).awaitTermination()
    return read_activity(spark, root)
