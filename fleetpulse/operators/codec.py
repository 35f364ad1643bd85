"""Decoding of raw JSON events and encoding of events and state rows as JSON.

Decoding reads every payload field as text first and converts afterwards:
devices send numbers both bare and quoted, and a typed JSON reader would
silently null a quoted timestamp.  One parse per record classifies it as
decodable or not, so the event rows and the quarantine side output are two
filters over the same parsed column and together cover every record once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.config import HISTORY_COLUMNS, RAW_FIELDS, SIGNALS, Signal
from fleetpulse.functions.readings import as_double, as_long, quantize
from fleetpulse.functions.time import iso_millis, iso_offset_from_millis

_CORRUPT = "_corrupt_record"

_END = "end of the record"
_PARSED, _ALONE = "_parsed", "_alone"
_FLAT_OBJECT = r"^[ \t\r\n]*\{[^{]*\}[ \t\r\n]*$"

# Values that are decodable beyond doubt, told without a parse: a flat object of plain
# text and short numbers, with numbers in the fields that need them.  The number of
# fields is limited because the search goes one level deeper for each.
_PLAIN_TEXT = r'"[ !#-\[\]-z|~]*+"'
_SHORT_INTEGER = r"-?(?:0|[1-9][0-9]{0,17})"
_PLAIN_FIELD = (
    rf'(?:"timestamp": ?(?:{_SHORT_INTEGER}|"[0-9]{{1,18}}"|null)'
    rf'|"float_value": ?(?:{_SHORT_INTEGER}(?:\.[0-9]{{1,18}})?|"[0-9]{{1,18}}(?:\.[0-9]{{1,18}})?"|null)'
    rf'|(?!"timestamp"|"float_value"){_PLAIN_TEXT}: ?(?:{_PLAIN_TEXT}|{_SHORT_INTEGER}(?:\.[0-9]{{1,18}})?|null))'
)
_PLAIN_EVENT = rf"\A\{{{_PLAIN_FIELD}(?:, ?{_PLAIN_FIELD}){{0,30}}+\}}\z"

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}


def with_fields(records: DataFrame, names: Sequence[str], kind: T.DataType) -> DataFrame:
    """Records with the named fields of their JSON value, all read as one type,
    and ``_valid``: whether the value is one complete JSON object.

    Each value is parsed as a field of a larger object that closes with a field
    of its own.  Only a complete, valid value leaves that object valid, but several
    fields would do so too.  A value with one opening brace cannot hold more than
    one; any other must also be the only element of an array.
    """
    schema = T.StructType(
        [
            T.StructField("payload", T.StructType([T.StructField(name, kind) for name in names])),
            T.StructField(_END, T.IntegerType()),
            T.StructField(_CORRUPT, T.StringType()),
        ]
    )
    whole = F.concat(F.lit('{"payload":'), "value", F.lit(f',"{_END}":1}}'))
    alone = F.col("value").rlike(_FLAT_OBJECT) | (F.json_array_length(F.concat(F.lit("["), "value", F.lit("]"))) == 1)
    parsed = records.select(
        "*", F.inline_outer(F.array(F.struct(F.from_json(whole, schema, _PARSE_OPTIONS).alias(_PARSED), alone.alias(_ALONE))))
    )
    found = F.col(_PARSED)
    valid = found[_CORRUPT].isNull() & found["payload"].isNotNull() & (found[_END] == 1) & F.col(_ALONE)
    return parsed.select(*records.columns, f"{_PARSED}.payload.*", F.coalesce(valid, F.lit(False)).alias("_valid"))


def parse(log: DataFrame) -> DataFrame:
    """Parse each envelope's value once and attach the decode verdict.

    Adds one text column per payload field, and ``reason``: null for a decodable record, else a short description of the
    failure.  The parsed struct is expanded by a generator, which filters on
    its fields cannot be pushed beneath; otherwise the optimizer would copy
    the JSON parse into every condition that reads a field.
    """
    parsed = with_fields(log, RAW_FIELDS, T.StringType())
    ts_text = F.col("timestamp")
    fv_text = F.col("float_value")
    value = F.col("value")
    reason = (
        F.when(value.isNull() | value.rlike(r"^\s*$"), F.lit("empty record"))
        .when(
            ~F.col("_valid"),
            F.when(F.ltrim(value).startswith("{"), F.lit("malformed JSON")).otherwise(
                F.lit("not a JSON object")
            ),
        )
        .when(ts_text.isNotNull() & as_long(ts_text).isNull(), F.lit("timestamp is not an integer"))
        .when(fv_text.isNotNull() & as_double(fv_text).isNull(), F.lit("float_value is not a number"))
    )
    return parsed.withColumn("reason", reason).drop("_valid")


def decoded_columns(parsed: DataFrame) -> DataFrame:
    """Typed event columns of parsed, decodable rows."""
    return parsed.select(
        "partition",
        "offset",
        "record_ts",
        "did",
        as_long(F.col("timestamp")).alias("timestamp"),
        "name",
        "value_type",
        as_double(F.col("float_value")).alias("float_value"),
        "string_value",
        "int_value",
        "eventTime",
        "receivedTime",
    )


def decode(log: DataFrame) -> DataFrame:
    """Typed event rows of every decodable log record.

    Missing or null fields give nulls, undeclared fields are dropped and the
    envelope key is ignored; text fields keep their exact characters.
    """
    parsed = parse(log)
    return decoded_columns(parsed.where(F.col("reason").isNull()))


def quarantine(log: DataFrame) -> DataFrame:
    """Log records that cannot be decoded, with the reason, so the rest of
    the log is processed regardless.  Only values that may be among them are parsed."""
    parsed = parse(log.where(~F.coalesce(F.col("value").rlike(_PLAIN_EVENT), F.lit(False))))
    return parsed.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "record_ts", "value", "reason"
    )


def split(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded events and quarantined records of one log, from one parse."""
    return split_parsed(parse(log))


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decoded events and quarantined records of an already parsed log."""
    good = decoded_columns(parsed.where(F.col("reason").isNull()))
    bad = parsed.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "record_ts", "value", "reason"
    )
    return good, bad


def normalize(events: DataFrame) -> DataFrame:
    """Rename ``name`` to ``sensor_name``, key by device and stamp the
    ingestion time (the record time in UTC text).  No row is dropped."""
    return events.select(
        "partition",
        "offset",
        "record_ts",
        F.col("did").alias("did_key"),
        "did",
        "timestamp",
        F.col("name").alias("sensor_name"),
        "value_type",
        "string_value",
        "int_value",
        "float_value",
        "eventTime",
        "receivedTime",
        iso_millis(F.col("record_ts")).alias("dbIngestion_time"),
    )


def json_object(fields: Sequence[Column | str]) -> Column:
    """JSON text of a struct, with null fields written as JSON null."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def by_device(records: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Lay records out as on a topic: those of one key in one partition, in
    arrival order.  Records without a key are spread over all partitions.  With
    a fixed number of partitions a key has the same one in every write."""
    spread = F.when(F.col(key).isNull(), F.xxhash64("partition", "offset"))
    counts = [partitions] if partitions else []
    return records.repartition(*counts, key, spread).sortWithinPartitions(key, "record_ts", "partition", "offset")


def publish_normalized(normalized: DataFrame) -> DataFrame:
    """Keyed records of normalized events: device id as key, the history
    document as JSON value."""
    return normalized.select(
        F.col("did_key").alias("key"),
        json_object([F.col(c) for c in HISTORY_COLUMNS]).alias("value"),
        "partition",
        "offset",
    )


def publish_state(states: DataFrame, keep: Sequence[str] = (), signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Keyed records of state rows: device id as key, the whole row as JSON.

    ``keep`` names extra columns to carry along, e.g. for ordering a write.
    """
    return states.select(
        F.col("did").alias("key"),
        json_object(["did", "eventTime", *[s.column for s in signals], "ingestion_time"]).alias("value"),
        "partition",
        "offset",
        *keep,
    )


def _event_json(signal: Signal, readings_col: str, name: Column) -> Column:
    value = quantize(F.col(readings_col), signal.kind)
    base = [
        F.col("did"),
        F.col("timestamp"),
        iso_offset_from_millis(F.col("timestamp")).alias("eventTime"),
        iso_offset_from_millis(F.col("received_ms")).alias("receivedTime"),
        name.alias("name"),
        F.lit(signal.value_type).alias("value_type"),
        value.alias(signal.slot),
    ]
    return json_object(base)


def encode(readings: DataFrame, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """One event per reading, for the signal its metric_type names.

    The payload holds only the slot of that signal; readings of other
    metric types produce no event.
    """
    names = [s.name for s in signals]
    by_name = None
    for s in signals:
        expr = _event_json(s, s.column, F.col("metric_type"))
        cond = F.col("metric_type") == F.lit(s.name)
        by_name = F.when(cond, expr) if by_name is None else by_name.when(cond, expr)
    return readings.where(F.col("metric_type").isin(names)).select(
        F.col("did").alias("key"), by_name.alias("value")
    )


def encode_all_signals(readings: DataFrame, signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """One event per reading and signal with a non-null reading, whatever
    the reading's metric_type says."""
    per_signal = F.array(
        *[
            F.struct(
                F.lit(s.name).alias("sig"),
                F.when(F.col(s.column).isNotNull(), _event_json(s, s.column, F.lit(s.name))).alias("value"),
            )
            for s in signals
        ]
    )
    return (
        readings.select(F.col("did").alias("key"), F.inline(per_signal))
        .where(F.col("value").isNotNull())
        .select("key", "value")
    )


# State documents read back by field name; the type each field is read as.
STATE_DOCUMENT_FIELDS = (
    ("did", "string"),
    ("eventTime", "string"),
    ("odo", "double"),
    ("soc", "bigint"),
    ("speed", "bigint"),
    ("ignition", "bigint"),
    ("ingestion_time", "string"),
)


def read_documents(records: DataFrame, fields=STATE_DOCUMENT_FIELDS, keep_all: bool = False) -> DataFrame:
    """Read JSON values without a declared schema, picking fields by name.

    Fields are parsed to VARIANT; one that is missing, null or not convertible
    to its type reads as null, and of a repeated one the last counts.  Records
    whose value is not one complete JSON object give no row, or with ``keep_all``
    one without fields.
    """
    parsed = with_fields(records.select("key", "partition", "offset", "value"), [name for name, _ in fields], T.VariantType())
    return (parsed if keep_all else parsed.where("_valid")).select(
        "key",
        "partition",
        "offset",
        *[F.when(F.col("_valid"), F.try_variant_get(F.col(name), "$", typ)).alias(name) for name, typ in fields],
    )
