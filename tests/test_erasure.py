"""Erased devices leave no trace, and all other rows stay.  The rows are made up for the test."""

from fleetpulse.operators.erasure import erase_documents, erase_records
from fleetpulse.plans.erasure import erase_vehicles
from fleetpulse.sinks.tables import current_version
from tests.helpers import log_of, rows_of

GONE = [
    ("77", {"did": "5"}),  # by key
    ("5", {"did": "77", "timestamp": "soon"}),  # by field, though not decodable
    (None, '{"did": 77}'),
    ("5", '{"did": "77"'),  # damaged: the text tells
    (None, "[1177]"),
    ("77", None),
]
KEPT = [
    (None, None),
    ("5", ""),
    ("5", ""),
    ("177", {"did": "177"}),
    ("5", {"did": "5", "string_value": "77"}),  # another device's text
    (None, {"did": None, "name": "soc"}),
    ("5", "{"),
]


def _log(spark, records):
    return log_of(spark, [(key, value, 0, i, "2026-03-02T10:00:00Z") for i, (key, value) in enumerate(records)])


def test_records_of_a_device_go_and_others_stay_unchanged(spark):
    log = _log(spark, KEPT + GONE)
    left = erase_records(log, ["77"])
    assert left.schema == log.schema
    assert rows_of(left) == rows_of(_log(spark, KEPT))
    assert rows_of(erase_records(left, ["77"])) == rows_of(left)
    assert rows_of(erase_records(left, ["5"])) == rows_of(erase_records(log, ["5", "77"]))
    assert erase_records(log, []).count() == len(KEPT + GONE)


def test_documents_without_a_device_stay(spark):
    documents = spark.createDataFrame([("77", 1), ("177", 2), (None, 3), (None, 3)], "did string, n int")
    assert rows_of(erase_documents(documents, ["77"])) == rows_of(documents.where("n > 1"))


def test_a_second_run_into_the_same_target_gives_the_same_tables(spark, data_dir, scratch):
    runs = []
    for _ in range(2):
        counts = rows_of(erase_vehicles(spark, f"{data_dir}/sf0.001", target=scratch))
        runs.append((counts, rows_of(spark.read.parquet(current_version(spark, f"{scratch}/signal_log")))))
    assert runs[0] == runs[1]
    assert {name: kept for name, _, kept in runs[0][0]}["signal_log"] == len(runs[0][1])
