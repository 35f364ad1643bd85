"""Jobs over the stored latest-state collection and the exported state topic:
key lookups, samples, document ids, clustering and changelog compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import new_output_dir
from fleetpulse.operators import codec
from fleetpulse.operators.compaction import compact
from fleetpulse.operators.history import with_document_id
from fleetpulse.plans.inputs import state_changelog, state_store
from fleetpulse.sinks.tables import clustered, current_version, write_table, write_version

# Lists of ids up to this size are shipped to every task instead of shuffled.
BROADCAST_LIST_LIMIT = 100_000


def lookup_state(spark: SparkSession, tables_dir: str, did: str = "7781") -> DataFrame:
    """One device's stored state: zero or one row.  The equality reaches the
    Parquet scan, so files whose did range excludes it are skipped."""
    return state_store(spark, tables_dir).where(F.col("did") == F.lit(did))


def states_of(states: DataFrame, dids: DataFrame | Sequence[str]) -> DataFrame:
    """Rows of the listed devices, repeats in the list ignored.

    A Python list of known length is broadcast when it is small; a list
    given as a DataFrame is joined as a semi join and Spark's adaptive
    execution decides on broadcasting from its measured size.
    """
    spark = states.sparkSession
    if isinstance(dids, DataFrame):
        wanted = dids.select(F.col(dids.columns[0]).alias("did"))
        return states.join(wanted, "did", "left_semi")
    unique = sorted(set(dids) - {None})
    wanted = spark.createDataFrame([(d,) for d in unique], "did string")
    if len(unique) <= BROADCAST_LIST_LIMIT:
        wanted = F.broadcast(wanted)
    return states.join(wanted, "did", "left_semi")


def lookup_state_many(spark: SparkSession, tables_dir: str, dids: Sequence[str] | None = None) -> DataFrame:
    """Current states of a list of devices in one pass.  Without a list,
    all stored devices whose id ends in 7 are looked up."""
    states = state_store(spark, tables_dir)
    if dids is None:
        return states.where(F.col("did").endswith("7"))
    return states_of(states, dids)


def sample_state(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` stored states in did order."""
    return state_store(spark, tables_dir).orderBy(F.col("did").asc_nulls_first()).limit(n)


def state_document_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored states with ``_id`` built from the device id."""
    return with_document_id(state_store(spark, tables_dir), ["did"])


def cluster_state_by_device(spark: SparkSession, tables_dir: str, base: str | None = None) -> DataFrame:
    """Rewrite the state table as a new version sorted and split by did, so
    a lookup of one device reads only the file whose range holds it."""
    base = base or new_output_dir(spark, "state_clustered")
    write_version(clustered(state_store(spark, tables_dir), ["did"]), base)
    return spark.read.parquet(current_version(spark, base))


def compact_state_changelog(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Compact the exported state topic into a new table holding the newest
    row per device, honouring deletion markers."""
    target = target or new_output_dir(spark, "state_compacted")
    return write_table(compact(state_changelog(spark, tables_dir)), f"{target}/state")


def read_state_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published state records read back as documents, fields by name."""
    records = state_changelog(spark, tables_dir).dropDuplicates(["partition", "offset"])
    return codec.read_documents(records.where(F.col("value").isNotNull()))
