"""History jobs: loading the log into the idempotent history collection,
merging it into a stored one, rewriting it for fast key reads, and reads."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import HISTORY_COLUMNS, HISTORY_KEY, new_output_dir
from fleetpulse.operators import codec, history
from fleetpulse.plans.inputs import history_store, signal_log
from fleetpulse.sinks.tables import clustered, current_version, write_version

# Default window of a range read: the device, the signal and [from_ms, to_ms).
DEFAULT_DID = "7781"
DEFAULT_SENSOR = "speed"
DEFAULT_FROM_MS = 1772409600000
DEFAULT_TO_MS = 1774828800000


def _load(
    spark: SparkSession, tables_dir: str, target: str | None, job: str, build
) -> DataFrame:
    """Decode the log once, quarantine what cannot be decoded, build the
    history from the rest and write both beside each other."""
    target = target or new_output_dir(spark, job)
    # Both outputs read one parse of the log; the raw text is kept only for
    # the few records that are quarantined, so the cached rows stay narrow.
    parsed = codec.parse(signal_log(spark, tables_dir))
    parsed = parsed.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))
    parsed = parsed.drop("key", "_corrupt_record").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = codec.split_parsed(parsed)
        write_version(bad.dropDuplicates(["partition", "offset"]), f"{target}/quarantine")
        written = write_version(build(codec.normalize(good)), f"{target}/history")
    finally:
        parsed.unpersist()
    return spark.read.parquet(written)


def history_batch_load(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load the raw log into the history table: one document per business
    key, the last delivery winning as on a replace-by-key sink.  A rerun
    into the same target writes a new version that replaces the previous
    one for readers; no row is ever duplicated."""
    return _load(spark, tables_dir, target, "history", lambda n: history.one_per_key(n, "last"))


def history_dedup_keep_first(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """History under the never-overwrite rule: the first delivery of each
    business key is kept."""
    return _load(spark, tables_dir, target, "history_first", lambda n: history.one_per_key(n, "first"))


def history_merge_into_store(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Upsert the log into the stored history: a new delivery replaces the
    stored document of its key whole, new keys are inserted."""
    stored = history_store(spark, tables_dir)
    return _load(spark, tables_dir, target, "history_merge", lambda n: history.merge_into(stored, n))


def history_insert_if_absent(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Insert the first delivery of each unseen business key into the
    stored history, never changing a stored document."""
    stored = history_store(spark, tables_dir)
    return _load(spark, tables_dir, target, "history_insert", lambda n: history.insert_if_absent(stored, n))


def history_compact_rewrite(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Rewrite the history as one row per key into a new version laid out
    by (did, sensor_name, timestamp); readers switch to it only once the
    write has committed."""
    base = base or new_output_dir(spark, "history_compacted")
    good = codec.decode(signal_log(spark, tables_dir))
    rows = history.one_per_key(codec.normalize(good), "last")
    write_version(clustered(rows, list(HISTORY_KEY)), base)
    return spark.read.parquet(current_version(spark, base))


def history_document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored history documents with ``_id`` built from their business key."""
    return history.with_document_id(history_store(spark, tables_dir), ["did", "sensor_name", "timestamp"])


def history_range_read(
    spark: SparkSession,
    tables_dir: str,
    did: str = DEFAULT_DID,
    sensor_name: str = DEFAULT_SENSOR,
    from_ms: int = DEFAULT_FROM_MS,
    to_ms: int = DEFAULT_TO_MS,
) -> DataFrame:
    """One device's stored history for one signal over [from_ms, to_ms), in
    timestamp order.  All predicates reach the Parquet scan."""
    rows = history_store(spark, tables_dir).where(
        (F.col("did") == F.lit(did))
        & (F.col("sensor_name") == F.lit(sensor_name))
        & (F.col("timestamp") >= F.lit(from_ms))
        & (F.col("timestamp") < F.lit(to_ms))
    )
    return rows.orderBy("timestamp").select(*HISTORY_COLUMNS)


def sample_history(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` stored history documents in key order."""
    return history_store(spark, tables_dir).orderBy(
        F.col("did").asc_nulls_first(), F.col("sensor_name").asc_nulls_first(), F.col("timestamp").asc_nulls_first()
    ).limit(n)
