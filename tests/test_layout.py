"""Rewrites clustered by key: each file covers its own key range, readers
switch only to committed versions, and document ids mirror the keys."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetpulse.plans import history, stored
from fleetpulse.sinks.tables import clustered, current_version, write_version
from fleetpulse.sources.log import read_state


def file_ranges(path, column):
    ranges = []
    for f in sorted(glob.glob(os.path.join(path, "*.parquet"))):
        values = [v for v in pq.read_table(f, columns=[column]).column(column).to_pylist() if v is not None]
        if values:
            ranges.append((min(values), max(values), values == sorted(values)))
    return ranges


def test_clustered_files_hold_disjoint_sorted_ranges(spark, data_dir, scratch):
    states = read_state(spark, f"{data_dir}/sf0.01/state_store.parquet")
    path = write_version(clustered(states, ["did"], partitions=4), f"{scratch}/state")
    ranges = file_ranges(path, "did")
    assert len(ranges) > 1
    assert all(is_sorted for _, _, is_sorted in ranges)
    for (_, hi, _), (lo, _, _) in zip(ranges, ranges[1:]):
        assert hi < lo


def test_readers_see_only_committed_versions(spark, data_dir, scratch):
    states = read_state(spark, f"{data_dir}/sf0.001/state_store.parquet")
    first = write_version(states, f"{scratch}/state")
    assert current_version(spark, f"{scratch}/state") == first
    # a version whose write never committed has no _SUCCESS marker
    os.makedirs(f"{scratch}/state/v=999999999999999-unfinished")
    assert current_version(spark, f"{scratch}/state") == first
    second = write_version(states.limit(3), f"{scratch}/state")
    assert current_version(spark, f"{scratch}/state") == second


def test_clustered_jobs_keep_every_row(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    states = stored.cluster_state_by_device(spark, tables)
    assert states.count() == read_state(spark, f"{tables}/state_store.parquet").count()
    docs = history.history_compact_rewrite(spark, tables)
    assert docs.count() == docs.dropDuplicates(["did", "sensor_name", "timestamp"]).count()


def test_history_document_ids_mirror_the_business_key(spark, data_dir):
    docs = history.history_document_ids(spark, f"{data_dir}/odd")
    mismatch = docs.where(
        ~F.col("_id.did").eqNullSafe(F.col("did"))
        | ~F.col("_id.sensor_name").eqNullSafe(F.col("sensor_name"))
        | ~F.col("_id.timestamp").eqNullSafe(F.col("timestamp"))
    )
    assert mismatch.count() == 0
    assert docs.schema["_id"].dataType.fieldNames() == ["did", "sensor_name", "timestamp"]
    assert docs.count() == spark.read.parquet(f"{data_dir}/odd/history_store.parquet").count()


def test_rerun_into_the_same_target_replaces_without_deleting(spark, data_dir, scratch):
    from fleetpulse.sinks.tables import committed_versions

    tables = f"{data_dir}/sf0.001"
    first = sorted(map(tuple, history.history_batch_load(spark, tables, target=scratch).collect()), key=repr)
    again = sorted(map(tuple, history.history_batch_load(spark, tables, target=scratch).collect()), key=repr)
    assert first == again
    assert len(committed_versions(spark, f"{scratch}/history")) == 2
    assert len(committed_versions(spark, f"{scratch}/quarantine")) == 2
