"""Decoding tolerates wire-format variety and sets undecodable records aside.

The payloads here are made up for the tests, including the deliberately
broken ones.
"""

import json

from pyspark.sql import functions as F

from fleetpulse.operators import codec
from fleetpulse.operators.compaction import compact
from fleetpulse.plans.state import lookup_state_from_log
from fleetpulse.sources.log import ENVELOPE_SCHEMA
from tests.helpers import log_of, rows_of, ts

T0 = "2026-03-02T00:00:01.000Z"


def test_quoted_and_bare_numbers_decode_alike(spark):
    log = log_of(
        spark,
        [
            ("1", {"did": "1", "timestamp": "1772409601000", "name": "speed", "int_value": 25}, 0, 0, T0),
            ("1", {"did": "1", "timestamp": 1772409601000, "name": "speed", "int_value": "25"}, 0, 1, T0),
        ],
    )
    got = rows_of(codec.decode(log), "offset", "timestamp", "int_value")
    assert got == [(0, 1772409601000, "25"), (1, 1772409601000, "25")]


def test_missing_and_undeclared_fields(spark):
    sparse = {"did": "7", "timestamp": 5, "name": "odometer", "float_value": "12.5", "value": 3, "fw": "x"}
    log = log_of(spark, [(None, sparse, 1, 9, T0)])
    row = codec.decode(log).collect()[0]
    assert row.float_value == 12.5 and row.eventTime is None and row.string_value is None
    assert "value" not in codec.decode(log).columns and "fw" not in codec.decode(log).columns


def test_text_fields_keep_their_exact_characters(spark):
    log = log_of(spark, [("1", {"did": " 7781", "timestamp": 1, "name": "Speed ", "string_value": "Größe"}, 0, 0, T0)])
    row = codec.decode(log).collect()[0]
    assert (row.did, row.name, row.string_value) == (" 7781", "Speed ", "Größe")


BAD = [
    (None, "empty record"),
    ("", "empty record"),
    ("  \n", "empty record"),
    ('{"did":"1","timestamp":1}trailing', "malformed JSON"),
    ('{"did":"1","timestamp":17', "malformed JSON"),
    ("{did: '1', name: 'speed'}", "malformed JSON"),
    ('{"did":"1"},"a":1', "malformed JSON"),
    ('{"did":"1"},"payload":{"did":"2"}', "malformed JSON"),
    ('null,"payload":{"did":"9"}', "not a JSON object"),
    ('{"did":"1"}],"more":[{"did":"2"}', "malformed JSON"),
    ("null", "not a JSON object"),
    ("42", "not a JSON object"),
    ('[{"did":"1"}]', "not a JSON object"),
    ('{"did":"1","timestamp":"yesterday"}', "timestamp is not an integer"),
    ('{"did":"1","timestamp":1.5}', "timestamp is not an integer"),
    ('{"did":"1","timestamp":1,"float_value":"12,5"}', "float_value is not a number"),
    ('{"did":"1","timestamp":1,"float_value":true}', "float_value is not a number"),
]


def test_every_record_lands_in_exactly_one_output(spark):
    good = [("1", '{"did":"1","timestamp":null,"float_value":null}', 0, 100, T0),
            ("1", '{"did":"1","timestamp":" 42 ","float_value":"NaN"}', 0, 101, T0),
            ("1", '\t{"did":"{","more":{"did":"2"}}\n', 0, 102, T0)]
    bad = [("k", value, 0, i, T0) for i, (value, _) in enumerate(BAD)]
    log = log_of(spark, good + bad)
    events, quarantined = codec.split(log)
    assert rows_of(events, "offset") == [(100,), (101,), (102,)]
    got = {r.offset: r.reason for r in quarantined.collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(BAD)}


def test_odd_tables_split_cleanly(spark, data_dir):
    from fleetpulse.sources.log import read_log

    log = read_log(spark, f"{data_dir}/odd/signal_log.parquet")
    events, bad = codec.split(log)
    records = log.select("partition", "offset").distinct().count()
    good_ids = events.select("partition", "offset").distinct()
    bad_ids = bad.select("partition", "offset").distinct()
    assert good_ids.count() + bad_ids.count() == records
    assert good_ids.join(bad_ids, ["partition", "offset"]).count() == 0
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_only_one_complete_json_object_with_plain_numbers_is_decoded(spark):
    """Values made up for the test."""
    good = ['{"did":"1"}', ' {"did":"1","float_value":"-1.5e3"} ', '{"did":"1","timestamp":"5"}']
    bad = ["{'did':'1'}", '{"did":"1"}{"did":"2"}', '{"did":"1"} xx}', "null", "42", "[{}]", '{"did":"1"},"a":{"b":1}x']
    bad += [f'{{"did":"1","float_value":"{text}"}}' for text in ("12d", "12.5f", "0x1p3")]
    log = log_of(spark, [("1", value, 0, i, "2026-03-05T10:00:00Z") for i, value in enumerate(good + bad)])
    assert sorted(r.offset for r in codec.decode(log).collect()) == [0, 1, 2]
    assert codec.quarantine(log).count() == len(bad)


def test_a_device_with_escaped_characters_is_looked_up(spark, scratch):
    dids = ["a/b", 'q"q', "s\\s", "plain"]
    values = [json.dumps({"did": did, "name": "speed", "int_value": "7"}).replace("/", "\\/") for did in dids]
    rows = [(did, value, 0, i, ts("2026-03-05T10:00:00Z")) for i, (did, value) in enumerate(zip(dids, values))]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{scratch}/signal_log.parquet")
    for did in dids:
        assert [r.did for r in lookup_state_from_log(spark, scratch, did).collect()] == [did]


def test_documents_are_complete_objects(spark):
    """Texts made up for the test: whole objects give a row, anything else none."""
    texts = {
        1: '{"did":"a","soc":5,"odo":1.5}',
        2: '{"did":"a","did":"b","soc":"7"}',
        3: ' {"did":null,"soc":"x","more":[1,{"did":"c"}]} ',
        4: '{"did":"a"} xx}',
        5: '{"did":"a"}{"did":"b"}',
        6: "{'did':'a'}",
        7: "[1]",
        8: "null",
        9: "",
        10: None,
        11: "{}",
    }
    records = spark.createDataFrame([("k", text, 0, n) for n, text in texts.items()], "key string, value string, partition int, offset long")
    got = {r.offset: (r.did, r.soc, r.odo) for r in codec.read_documents(records).collect()}
    assert got == {1: ("a", 5, 1.5), 2: ("b", 7, None), 3: (None, None, None), 11: (None, None, None)}


def test_compaction_reads_repeated_fields_and_keeps_other_values_without_fields(spark):
    """Texts made up for the test."""
    texts = {"a": '{"did":"x","did":"a","soc":5}', "b": "no object", "c": None}
    records = spark.createDataFrame([(k, v, 0, 1) for k, v in texts.items()], "key string, value string, partition int, offset long")
    assert rows_of(compact(records), "key", "did", "soc") == [("a", "a", 5), ("b", None, None)]
