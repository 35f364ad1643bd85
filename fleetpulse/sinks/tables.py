"""Writing tables: versioned writes, retried writes and clustered layouts.

Plain Parquet has no MERGE and no atomic replace, so nothing here deletes
or overwrites data.  Every write adds a new version folder below a table's
base; Spark writes ``_SUCCESS`` there only when the job commits, and readers
take the newest committed version.  Re-running a job therefore replaces the
table's content for readers without removing anything, a failed attempt
leaves an uncommitted folder that readers never see, and old versions stay
readable until an operator's retention policy removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.config import STATE_WRITE_DELAY_MS, STATE_WRITE_RETRIES

_VERSION_PREFIX = "v="


def with_retries(
    action: Callable[[], object],
    retries: int = STATE_WRITE_RETRIES,
    delay_ms: int = STATE_WRITE_DELAY_MS,
):
    """Run an idempotent write, retrying a failure up to ``retries`` times
    with a fixed pause, the way the state sink retries a failed batch."""
    attempt = 0
    while True:
        try:
            return action()
        except Exception:
            if attempt >= retries:
                raise
            attempt += 1
            time.sleep(delay_ms / 1000.0)


def clustered(df: DataFrame, keys: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Lay rows out by key: each output file covers one sorted key range, so
    Parquet min/max statistics let a key lookup skip almost every file."""
    ranged = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_version(df: DataFrame, base: str, tag: str = "", lookup: Sequence[str] = (), **options: str) -> str:
    """Write a new complete version of a dataset below ``base``.

    Readers keep using the previous version until this write has committed
    (Spark writes ``_SUCCESS`` only at job commit); see ``current_version``.
    ``tag`` is appended to the version's name for readers to interpret.  Columns in
    ``lookup`` get Bloom filters, with which a search for one value skips row
    groups that lack it, even where rows are in no order.  (Where a row group's
    values all fit its dictionary, Parquet uses that instead.)  ``options`` are further
    ones of the Parquet writer.
    """
    name = f"{_VERSION_PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}{tag}"
    path = f"{base.rstrip('/')}/{name}"
    filters = {f"parquet.bloom.filter.enabled#{name}": "true" for name in lookup}
    if lookup:  # as small as the number of distinct values allows
        filters["parquet.bloom.filter.adaptive.enabled"] = "true"
    df.write.mode("errorifexists").options(**filters, **options).parquet(path)
    return path


def is_committed(spark: SparkSession, path: str) -> bool:
    """Whether the write of a version has committed."""
    fs, marker = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def committed_versions(spark: SparkSession, base: str) -> list[str]:
    """Every committed version below ``base``, oldest first."""
    paths = [f"{base.rstrip('/')}/{name}" for name in subfolders(spark, base) if name.startswith(_VERSION_PREFIX)]
    return [path for path in paths if is_committed(spark, path)]


def current_version(spark: SparkSession, base: str) -> str | None:
    """The newest committed version of a versioned dataset, or None."""
    names = [name for name in subfolders(spark, base) if name.startswith(_VERSION_PREFIX)]
    paths = (f"{base.rstrip('/')}/{name}" for name in reversed(names))
    return next((path for path in paths if is_committed(spark, path)), None)


def write_table(df: DataFrame, base: str) -> DataFrame:
    """Write a new version of a table and read it back from storage."""
    return df.sparkSession.read.parquet(write_version(df, base))


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly below ``path`` (none if it is absent)."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(root) if st.isDirectory())
