"""Reading change logs back: a table of one batch takes no shuffle."""

from pyspark.sql import functions as F

from fleetpulse.streaming import changelog
from tests.helpers import rows_of


def _shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_changes_of_a_single_batch_are_read_without_a_shuffle(spark, data_dir, tmp_path):
    changes = changelog.stream_state_changelog(spark, f"{data_dir}/sf0.001", str(tmp_path / "changes"))
    assert _shuffles(changes) == 0
    assert changes.count() == changes.select("partition", "offset").distinct().count() > 0


def test_published_states_of_a_single_batch_are_read_without_a_shuffle(spark, data_dir, tmp_path):
    topic = changelog.stream_publish_state(spark, f"{data_dir}/sf0.001", str(tmp_path / "topic"))
    assert _shuffles(topic) == 0
    assert topic.count() == topic.select("partition", "offset").distinct().count() > 0


def test_several_batches_give_the_newest_row_of_each_record(spark, data_dir, tmp_path):
    log = spark.read.parquet(f"{data_dir}/sf0.001/signal_log.parquet")
    late = F.col("partition") % 2 == 0
    source, target = str(tmp_path / "log"), str(tmp_path / "changes")
    for part in (log.where(~late), log.where(late)):
        part.coalesce(1).write.mode("append").parquet(source)
    found = changelog.stream_state_changelog(spark, f"{data_dir}/sf0.001", target, source, max_files_per_trigger=1)
    assert _shuffles(found) > 0
    assert rows_of(found) == rows_of(changelog.stream_state_changelog(spark, f"{data_dir}/sf0.001", str(tmp_path / "whole")))
