"""Keyed tables kept up to date by streaming jobs, on plain Parquet.

Parquet has no MERGE, so a streaming sink writes each micro-batch's rows as
a new version of a folder below ``<table>/deltas``.  The folder's name holds
the batch's number in the table, the stream and the stream's own batch id: a
batch replayed after a failure finds its folder again, while a stream with
another checkpoint goes on counting and hides nothing.  Readers take the
newest committed version of every batch, so reading a replayed one gives the
same table.  Readers fold the stored base and all batches by key in one
aggregation; write cost follows the batch, not the table, and nothing is
ever deleted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.config import HISTORY_KEY, SIGNALS, Signal
from fleetpulse.operators import history
from fleetpulse.sinks.tables import clustered, current_version, is_committed, subfolders, with_retries, write_version
from fleetpulse.sources.log import HISTORY_SCHEMA, read_history, read_state, state_schema

DELTAS = "deltas"
QUARANTINE = "quarantine"

_ORDER_FIELDS = [
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
]
HISTORY_DELTA_SCHEMA = T.StructType(_ORDER_FIELDS + list(HISTORY_SCHEMA.fields))
_VERSION_FIELDS = [T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType())]
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


_FOLDER = "batch_id="
# Set by Spark on the thread that runs a streaming query; lives in its checkpoint.
_STREAM_ID = "sql.streaming.queryId"


def _number(folder: str) -> int:
    """A batch's number in its table, from the folder's name."""
    return int(folder.removeprefix(_FOLDER).split("-", 1)[0])


def _batch_folders(spark: SparkSession, root: str) -> list[str]:
    return [name for name in subfolders(spark, root) if name.startswith(_FOLDER)]


def _span(folder: str) -> tuple[int, int] | None:
    """First and last hour of a batch's rows, if its folder's name holds them."""
    found = re.match(rf"{_FOLDER}\d+-h(-?\d+)_(-?\d+)-", folder)
    return (int(found[1]), int(found[2])) if found else None


def require_one_writer(spark: SparkSession, table: str) -> None:
    """Refuse to write a table that another stream has written.  Call it where a
    stream's rows replace whole rows, as it knows only its own events."""
    stream = spark.sparkContext.getLocalProperty(_STREAM_ID)
    folders = _batch_folders(spark, f"{table.rstrip('/')}/{DELTAS}")
    if any(f"-{stream}-" not in name for name in folders):
        raise ValueError(f"{table} is written by another stream; a state table takes one")


def write_delta(
    df: DataFrame,
    table: str,
    batch_id: int,
    part: str = DELTAS,
    retry: bool = False,
    hours: tuple[int, int] | None = None,
) -> int:
    """Write one micro-batch's rows as a new version of that batch and return
    its number in the table.  A replayed batch adds an identical version, which
    readers take once; batches of another stream get numbers of their own.
    ``hours``, the first and last hour that the rows belong to, let readers skip
    the batch."""
    spark = df.sparkSession
    root = f"{table.rstrip('/')}/{part}"
    mark = f"-{spark.sparkContext.getLocalProperty(_STREAM_ID) or 'batch'}-{batch_id}"
    folders = _batch_folders(spark, root)
    number = next((_number(name) for name in folders if name.endswith(mark)), None)
    if number is None:
        number = max(map(_number, folders), default=-1) + 1
    span = f"-h{hours[0]}_{hours[1]}" if hours else ""
    base = f"{root}/{_FOLDER}{number}{span}{mark}"
    lookup = ["did"] if part == DELTAS and "did" in df.columns else []
    if retry:
        with_retries(lambda: write_version(df, base, lookup=lookup, compression="zstd"))
    else:
        write_version(df, base, lookup=lookup, compression="zstd")
    return number


def read_deltas(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    part: str = DELTAS,
    after: int | None = None,
    until: int | None = None,
    from_hour: int | None = None,
    before_hour: int | None = None,
) -> DataFrame:
    """The committed rows of the micro-batches of a table, with their number
    as ``batch_id``: the newest committed version of each batch folder.
    ``after`` and ``until`` bound the numbers.  Batches whose hours all come before
    ``from_hour``, or not before ``before_hour``, are left out.  Folders outside
    these bounds are not even listed."""
    root = f"{table.rstrip('/')}/{part}"
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    paths = []
    for name in _batch_folders(spark, root):
        batch = _number(name)
        if (after is not None and batch <= after) or (until is not None and batch > until):
            continue
        span = _span(name)
        if span and from_hour is not None and span[1] < from_hour:
            continue
        if span and before_hour is not None and span[0] >= before_hour:
            continue
        newest = current_version(spark, f"{root}/{name}")
        if newest is not None:
            paths.append(newest)
    if not paths:
        return spark.createDataFrame([], full)
    folders = [T.StructField("batch_id", T.StringType()), T.StructField("v", T.StringType())]
    rows = spark.read.schema(T.StructType(list(schema.fields) + folders)).option("basePath", root).parquet(*paths)
    number = F.substring_index("batch_id", "-", 1).cast("long")
    return rows.select(*schema.fieldNames(), number.alias("batch_id"))


def last_batch(spark: SparkSession, table: str, part: str = DELTAS) -> int:
    """The highest number of a batch with a committed version, from folder
    names alone; -1 when the table has none."""
    root = f"{table.rstrip('/')}/{part}"
    for name in sorted(_batch_folders(spark, root), key=_number, reverse=True):
        if current_version(spark, f"{root}/{name}") is not None:
            return _number(name)
    return -1


def newest_first(spark: SparkSession, base: str) -> Iterator[str]:
    """Committed versions below ``base``, newest first; each is looked up only when asked for."""
    for name in reversed(subfolders(spark, base)):
        if is_committed(spark, f"{base}/{name}"):
            yield f"{base}/{name}"


def write_folded(df: DataFrame, base: str, tag: str) -> DataFrame:
    """Write a tagged version below ``base`` and read it back."""
    return df.sparkSession.read.schema(df.schema).parquet(write_version(df, base, tag))


SNAPSHOTS = "snapshots"
_UPTO = "-upto"


def _snapshot(spark: SparkSession, table: str) -> tuple[str | None, int]:
    """The newest committed snapshot of a table and the last batch it holds."""
    path = current_version(spark, f"{table.rstrip('/')}/{SNAPSHOTS}")
    if path is None:
        return None, -1
    return path, int(path.rsplit(_UPTO, 1)[1])


def _history_parts(
    spark: SparkSession, table: str, base: str | None, until: int | None = None
) -> tuple[DataFrame, DataFrame, int]:
    """Stored documents and deliveries to fold: from the newest snapshot and
    the batches after it, or from the base and every batch (up to batch
    ``until`` when given)."""
    snapshot, upto = _snapshot(spark, table)
    if snapshot is None:
        deltas = read_deltas(spark, table, HISTORY_DELTA_SCHEMA, until=until).drop("batch_id")
        stored = read_history(spark, base) if base else spark.createDataFrame([], HISTORY_SCHEMA)
        return stored, deltas, upto
    snap = spark.read.parquet(snapshot)
    stored = snap.where(F.col("stored")).select(*HISTORY_SCHEMA.fieldNames())
    carried = snap.where(~F.col("stored")).select(*HISTORY_DELTA_SCHEMA.fieldNames())
    later = read_deltas(spark, table, HISTORY_DELTA_SCHEMA, after=upto, until=until).drop("batch_id")
    return stored, carried.unionByName(later), upto


def read_history_table(spark: SparkSession, table: str, base: str | None, keep: str = "last") -> DataFrame:
    """Current content of a streamed history: the base collection (or the
    newest snapshot) with every later batch's deliveries folded in by
    business key.

    ``keep="last"`` replaces a stored document with the latest delivery in
    arrival order; ``keep="first"`` inserts only keys the base lacks, taking
    their earliest delivery whatever batch it arrived in.
    """
    stored, deliveries, _ = _history_parts(spark, table, base)
    return history.fold(stored, deliveries, keep)


def compact_history_table(spark: SparkSession, table: str, base: str | None, keep: str = "last") -> str:
    """Fold every committed batch into a new snapshot clustered by business
    key, so that reads stop growing with the number of batches.

    The snapshot keeps each delivery's arrival position, so batches written
    later (even with older deliveries) still fold in correctly.  Readers
    switch to it only once it has committed.
    """
    upto = last_batch(spark, table)
    stored, deliveries, _ = _history_parts(spark, table, base, until=upto)
    folded = history.fold(stored, deliveries, keep, with_order=True)
    snapshot_path = f"{table.rstrip('/')}/{SNAPSHOTS}"
    return write_version(clustered(folded, list(HISTORY_KEY)), snapshot_path, f"{_UPTO}{upto}")


def read_state_table(
    spark: SparkSession,
    table: str,
    base: str | None,
    until: int | None = None,
    signals: Sequence[Signal] = SIGNALS,
) -> DataFrame:
    """Current content of a streamed state table: for every device the row
    of the latest batch that updated it, else its row in the newest snapshot
    or the stored collection.  ``until`` leaves out batches after it."""
    snapshot, upto = _snapshot(spark, table)
    schema = state_schema(signals)
    deltas = read_deltas(spark, table, schema, after=upto if snapshot else None, until=until)
    if snapshot or base:
        stored = read_state(spark, snapshot or base, signals)
        deltas = stored.withColumn("batch_id", F.lit(upto).cast("long")).unionByName(deltas)
    return _newest_rows(deltas, ["batch_id"], schema)


def _newest_rows(rows: DataFrame, version: Sequence[str], schema: T.StructType) -> DataFrame:
    """Each device's whole row with the greatest version."""
    row = F.struct(*schema.fieldNames()).alias("row")
    newest = rows.groupBy("did").agg(F.max(F.struct(*version, row)).alias("newest"))
    # The id comes from the key, so that a filter on it reaches the files.
    return newest.select("did", *[F.col(f"newest.row.{name}") for name in schema.fieldNames() if name != "did"]).select(
        *schema.fieldNames()
    )


def read_versioned_state(
    spark: SparkSession, table: str, base: str | None, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Current content of a state table written from its topic: for every device
    the document with the greatest (offset, partition), whatever batch it came in,
    else its row in the stored collection."""
    schema = state_schema(signals)
    documents = read_deltas(spark, table, T.StructType([*_VERSION_FIELDS, *schema.fields])).drop("batch_id")
    if base:
        documents = documents.unionByName(read_state(spark, base, signals), allowMissingColumns=True)
    return _newest_rows(documents, ["offset", "partition"], schema)


def compact_state_table(
    spark: SparkSession, table: str, base: str | None, signals: Sequence[Signal] = SIGNALS
) -> str:
    """Fold every committed batch into a new snapshot clustered by did."""
    upto = last_batch(spark, table)
    current = read_state_table(spark, table, base, until=upto, signals=signals)
    snapshot_path = f"{table.rstrip('/')}/{SNAPSHOTS}"
    return write_version(clustered(current, ["did"]), snapshot_path, f"{_UPTO}{upto}")


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Quarantined records of a streamed table, each record once."""
    rows = read_deltas(spark, table, QUARANTINE_SCHEMA, QUARANTINE).drop("batch_id")
    return rows.dropDuplicates(["partition", "offset"])
