"""The quarantine parses only values that may be undecodable, and misses none.

All payloads are made up for the tests, including the deliberately broken ones.
"""

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import codec
from tests.helpers import log_of

PLAIN = '{"did":"7","timestamp":"1772409601000","name":"soc","float_value":0.5,"int_value":80}'
CHANGES = [
    ("}", "} "), ("}", "}}"), ("}", ',"a":1'), ("}", ",}"), ("}", '},"a":1'), ("}", '}\n{"a":1}'),
    ('"1772409601000"', "1.5"), ('"1772409601000"', '"1.5"'), ('"1772409601000"', '""'), ('"1772409601000"', "007"),
    ('"1772409601000"', '"9999999999999999999"'), ('"1772409601000"', "true"), ('"1772409601000"', "null"), ('"1772409601000"', "-5"),
    ("0.5", '"x"'), ("0.5", '""'), ("0.5", "0.5.5"), ("0.5", ".5"), ("0.5", "5."), ("0.5", "00"), ("0.5", '"12d"'), ("0.5", "null"),
    ("80", "{}"), ("80", "[1]"), ("80", '"a\\"'), ("80", '"a\\x"'), ("80", '"\t"'), ("80", "-"), ("80", '80,"timestamp":"x"'),
    ("80", '80,"float_value":"x"'), ("80", '80,"\\u0074imestamp":"x"'), ("80", "NaN"), ("80", "+1"), ("80", "'80'"), ("80", '"é{"'),
    ('"did"', "did"), ('"did"', "'did'"), ('"did":', '"did"'), ('"did":"7",', '"did":"7" '), ("{", " {"), ("{", "[{"),
]


@pytest.fixture
def log(spark):
    values = [None, "", " ", "null", "{}", PLAIN, PLAIN.replace(":", ": ").replace(",", ", ")]
    values += [PLAIN.replace(old, new, 1) for old, new in CHANGES]
    values += ["{" + ",".join(f'"f{i}":{i}' for i in range(20_000)) + end for end in ("}", "")]
    rows = [(None, value, 0, i, "2026-03-02T00:00:01.000Z") for i, value in enumerate(values)]
    return log_of(spark, rows)


def test_every_undecodable_record_is_quarantined(log):
    _, expected = codec.split(log)
    assert sorted(codec.quarantine(log).collect()) == sorted(expected.collect())
    assert expected.count() > 25


def test_usual_records_are_not_parsed(log):
    usual = log.where(F.col("value").isin(PLAIN, PLAIN.replace(":", ": ").replace(",", ", ")))
    assert usual.count() == usual.where(F.col("value").rlike(codec._PLAIN_EVENT)).count() == 2
