"""Latest state per device, as one row per device or as a per-event change log.

"Latest" is always the maximum of an ordering: arrival order (record time,
partition, offset) or event-time order (event instant first, then arrival).
Each signal keeps the value of the greatest ordering among events that carry
a reading of it, so a reading is the maximum of ``struct(order..., value)``
over non-null values.  That makes the whole state one ``groupBy(did).agg``:
partial aggregation runs before the shuffle, so even a device holding a large
share of the log reaches the reducer as one row per map task.

The change log needs the same maximum over a running prefix of each device's
events.  It is computed as a two-level scan over time chunks of the record
time: per-chunk maxima are small, a window over them gives the carry into
each chunk, and a window inside each (device, chunk) finishes the job.  A busy
device is therefore spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import SIGNALS, Signal
from fleetpulse.functions.readings import reading
from fleetpulse.functions.time import event_instant, iso_millis

ARRIVAL = "arrival"
EVENT_TIME = "event_time"

# Default width of a time chunk in the change-log scan: one hour of record time.
DEFAULT_CHUNK_SECONDS = 3600


def with_readings(events: DataFrame, name_col: str = "name", signals: Sequence[Signal] = SIGNALS) -> DataFrame:
    """Add each signal's reading column (null unless the event carries it)."""
    return events.select(
        "*",
        *[
            reading(s, F.col(name_col), F.col(s.slot)).alias(s.column)
            for s in signals
        ],
    )


def with_event_ts(events: DataFrame) -> DataFrame:
    """Add ``event_ts``: eventTime as an instant, else the device timestamp,
    else the record time."""
    return events.withColumn(
        "event_ts", event_instant(F.col("eventTime"), F.col("timestamp"), F.col("record_ts"))
    )


def order_columns(order: str) -> list[str]:
    """Columns whose ascending order decides which record is latest."""
    if order == ARRIVAL:
        return ["record_ts", "partition", "offset"]
    if order == EVENT_TIME:
        return ["event_ts", "record_ts", "partition", "offset"]
    raise ValueError(f"unknown order {order!r}; use {ARRIVAL!r} or {EVENT_TIME!r}")


def ranked(value: Column, order: Sequence[str]) -> Column:
    """A struct that compares by the order columns and carries the value;
    null when the value is null, so maxima skip missing readings."""
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    return F.when(value.isNotNull(), F.struct(*fields, value.alias("v")))


def stamp(order: Sequence[str], payload: Sequence[str]) -> Column:
    """A struct comparing by the order columns, carrying payload columns."""
    fields = [F.col(c).alias(f"o{i}") for i, c in enumerate(order)]
    return F.struct(*fields, *[F.col(c).alias(f"p_{c}") for c in payload])


def latest_state(
    events: DataFrame,
    order: str = ARRIVAL,
    name_col: str = "name",
    signals: Sequence[Signal] = SIGNALS,
) -> DataFrame:
    """One row per device with the latest reading of every signal.

    ``events`` are decoded (or normalized) events; those without a device id
    are ignored.  eventTime is the latest non-null eventTime of any event and
    ingestion_time the record time of the device's latest event, in UTC text.
    """
    rows = with_readings(events.where(F.col("did").isNotNull()), name_col, signals)
    if order == EVENT_TIME:
        rows = with_event_ts(rows)
    folded = fold_latest(rows, ["did"], order_columns(order), signals)
    return folded.select(
        "did",
        "eventTime",
        *[s.column for s in signals],
        iso_millis(F.col("_last.p_record_ts")).alias("ingestion_time"),
    )


def fold_latest(
    rows: DataFrame,
    keys: Sequence[str],
    ranking: Sequence[str],
    signals: Sequence[Signal] = SIGNALS,
    payload: Sequence[str] = ("record_ts",),
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Group rows that already carry reading columns and keep, per key, the
    highest-ranked non-null value of each signal and of eventTime, plus
    ``_last``: the payload of the highest-ranked row of any kind.

    ``extra`` aggregates are computed in the same pass, so callers can fold
    other inputs (a stored row, flags) without another shuffle.
    """
    aggs = [F.max(ranked(F.col(s.column), ranking)).alias(s.column) for s in signals]
    aggs.append(F.max(ranked(F.col("eventTime"), ranking)).alias("eventTime"))
    aggs.append(F.max(stamp(ranking, payload)).alias("_last"))
    folded = rows.groupBy(*keys).agg(*aggs, *extra)
    extra_names = [c for c in folded.columns if c not in set(keys) | {s.column for s in signals} | {"eventTime", "_last"}]
    return folded.select(
        *keys,
        F.col("eventTime.v").alias("eventTime"),
        *[F.col(f"{s.column}.v").alias(s.column) for s in signals],
        "_last",
        *extra_names,
    )


def latest_by_signal(
    events: DataFrame,
    name_col: str = "name",
    signals: Sequence[Signal] = SIGNALS,
) -> DataFrame:
    """Long form of the arrival-order state: one row per (device, signal)
    with a valid reading, naming the record that supplied it."""
    rows = with_readings(events.where(F.col("did").isNotNull()), name_col, signals)
    value = F.coalesce(*[F.col(s.column).cast("double") for s in signals])
    valid = rows.where(F.col(name_col).isin([s.name for s in signals]) & value.isNotNull())
    keys = order_columns(ARRIVAL)
    best = valid.groupBy("did", F.col(name_col).alias("sensor_name")).agg(
        F.max(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(keys)], value.alias("v"))).alias("b")
    )
    return best.select(
        "did",
        "sensor_name",
        F.col("b.v").alias("value"),
        F.col("b.o1").alias("partition"),
        F.col("b.o2").alias("offset"),
        F.col("b.o0").alias("record_ts"),
    )


# Busy periods of a device get chunks holding about this many records each.
DEFAULT_CHUNK_ROWS = 1_000_000
# At most this many periods get chunks of their own; the table of their widths
# is sent to every task.
MAX_WIDTHS = 200_000


def _period(ts: Column, chunk_seconds: int) -> Column:
    """Start of the period of ``chunk_seconds`` an instant falls in, in microseconds."""
    return F.unix_micros(ts) - F.pmod(F.unix_micros(ts), F.lit(chunk_seconds * 1_000_000))


def chunk_widths(
    log: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS, chunk_seconds: int = DEFAULT_CHUNK_SECONDS
) -> DataFrame:
    """Chunk widths for the periods in which a device has too many records for
    one chunk: about ``chunk_rows`` records each, more if the log is so large
    that there would be over ``MAX_WIDTHS`` such periods.

    Records are counted by the envelope key, which needs no JSON parse and is
    normally the device id.  A device whose records lack keys keeps whole
    periods: results stay exact, only the balance differs.
    """
    chunk_rows = max(chunk_rows, -(-log.count() // MAX_WIDTHS))
    period = _period(F.col("record_ts"), chunk_seconds).alias("_period")
    at = F.unix_micros("record_ts")
    counted = log.where(F.col("key").isNotNull()).groupBy(F.col("key").alias("did"), period).agg(
        F.count("*").alias("n"), (F.max(at) - F.min(at) + 1).alias("span")
    )
    width = F.greatest(F.lit(1), F.floor(F.col("span") * F.lit(chunk_rows) / F.col("n"))).cast("long")
    return counted.where(F.col("n") > chunk_rows).select("did", "_period", width.alias("width_us"))


def with_chunks(rows: DataFrame, chunk_seconds: int, widths: DataFrame | None, at: str = "record_ts") -> DataFrame:
    """Add ``_chunk``, the start of each row's slice of record time (or of the time
    in ``at``): a period of ``chunk_seconds``, or a part of it where ``widths``
    (see ``chunk_widths``) says so."""
    if widths is None:
        return rows.withColumn("_chunk", _period(F.col(at), chunk_seconds))
    into = F.unix_micros("record_ts") - F.col("_period")
    part = F.coalesce(into - F.pmod(into, F.col("width_us")), F.lit(0))
    return (
        rows.withColumn("_period", _period(F.col("record_ts"), chunk_seconds))
        .join(F.broadcast(widths), ["did", "_period"], "left")
        .withColumn("_chunk", F.col("_period") + part)
        .drop("_period", "width_us")
    )


def running_max(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk_col: str,
    measures: dict[str, Column],
    include_current: bool = True,
    carried: DataFrame | None = None,
) -> DataFrame:
    """For every row, the maximum of each measure over the rows of the same
    keys that come before it in ``order`` (and the row itself when
    ``include_current``).

    ``chunk_col`` must be monotone in ``order`` within a key.  Rows should be
    hash-partitioned by ``keys + [chunk_col]`` already.  A window inside each
    chunk gives the running maximum there; the chunk totals, taken from the
    same windowed rows so that the input is scanned and shuffled once, feed
    a window over chunks that gives the carry into each chunk.  Keys must
    not be null.  ``carried`` adds what is known from before all rows: one row per
    key, with a column for each measure.
    """
    part = [*keys, chunk_col]
    upto = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = [F.max(m).over(upto).alias(f"{n}__upto") for n, m in measures.items()]
    if not include_current:
        inside += [F.max(m).over(before).alias(f"{n}__in") for n, m in measures.items()]
    scanned = rows.select("*", *inside)
    if include_current:
        scanned = scanned.select("*", *[F.col(f"{n}__upto").alias(f"{n}__in") for n in measures])
    totals = scanned.groupBy(*part).agg(*[F.max(f"{n}__upto").alias(n) for n in measures])
    if carried is not None:
        # No chunk comes before a null one.
        before_all = F.lit(None).cast(totals.schema[chunk_col].dataType).alias(chunk_col)
        totals = totals.unionByName(carried.select(*keys, before_all, *measures))
    earlier = Window.partitionBy(*keys).orderBy(chunk_col).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*part, *[F.max(F.col(n)).over(earlier).alias(f"{n}__carry") for n in measures])
    joined = scanned.join(carry, on=part, how="left")
    return joined.select(
        *[c for c in rows.columns],
        *[F.greatest(F.col(f"{n}__in"), F.col(f"{n}__carry")).alias(n) for n in measures],
    )


def distinct_records(rows: DataFrame, keys: Sequence[str], has_copies: bool = True) -> DataFrame:
    """Keep one copy of each log record, then hash-partition rows by ``keys``.

    Copies (same partition and offset) are collapsed by an aggregation that
    runs partially in every map task before its shuffle, so even a record
    copied a great many times cannot pile up in one task; only then are the
    rows laid out by ``keys`` for the windows that follow.  A log read
    straight from a topic has unique ids: ``has_copies=False`` skips the
    collapse and its shuffle.
    """
    unique = rows.dropDuplicates(["partition", "offset"]) if has_copies else rows
    return unique.repartition(*keys)


def state_measures(order: str, signals: Sequence[Signal] = SIGNALS) -> dict[str, Column]:
    """What a device's state after an event is the maximum of, over rows with
    reading columns (and ``event_ts`` for event-time order)."""
    ranking = order_columns(order)
    measures = {f"m_{s.column}": ranked(F.col(s.column), ranking) for s in signals}
    measures["m_eventTime"] = ranked(F.col("eventTime"), ranking)
    if order == EVENT_TIME:
        measures["m_last"] = stamp(ranking, ["record_ts"])
    return measures


def state_totals(
    events: DataFrame, by: Sequence[Column] = (), order: str = ARRIVAL, signals: Sequence[Signal] = SIGNALS
) -> DataFrame:
    """Each device's measures over all its events, or for each value of ``by``.
    ``state_changelog`` can go on from them without reading these events again."""
    rows = with_readings(events.where(F.col("did").isNotNull()), signals=signals)
    if order == EVENT_TIME:
        rows = with_event_ts(rows)
    return rows.groupBy("did", *by).agg(*[F.max(m).alias(n) for n, m in state_measures(order, signals).items()])


def state_changelog(
    events: DataFrame,
    order: str = ARRIVAL,
    name_col: str = "name",
    signals: Sequence[Signal] = SIGNALS,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    widths: DataFrame | None = None,
    has_copies: bool = True,
    keep: Sequence[str] = (),
    carried: DataFrame | None = None,
    since: str | None = None,
) -> DataFrame:
    """The device's state after each of its events, in arrival order.

    Arrival order always decides which events are included; ``order``
    decides which of them supplies each reading.  With arrival order a row's
    ingestion_time is its own record time; with event time it is that of the
    included event with the greatest event instant.  ``widths`` gives busy
    devices narrower chunks (see ``chunk_widths``); ``has_copies=False``
    declares record ids unique (a topic, not an export) and saves a shuffle.
    ``keep`` names event columns to carry along.  ``carried`` holds the totals of
    earlier events (see ``state_totals``), one row per device.  ``since`` names a
    boolean event column: a device's rows before its first event with it are left out.
    """
    rows = with_readings(events.where(F.col("did").isNotNull()), name_col, signals)
    rows = with_chunks(rows, chunk_seconds, widths)
    if order == EVENT_TIME:
        rows = with_event_ts(rows)
    rows = distinct_records(rows, ["did", "_chunk"], has_copies)
    measures = state_measures(order, signals)
    if since:
        # As a measure, it is in both parts of the scan, so they can share their shuffle.
        measures["m_since"] = F.col(since)
        carried = carried.withColumn("m_since", F.lit(False)) if carried is not None else None
    scanned = running_max(rows, ["did"], order_columns(ARRIVAL), "_chunk", measures, carried=carried)
    if since:
        scanned = scanned.where("m_since")
    ingestion = F.col("m_last.p_record_ts") if order == EVENT_TIME else F.col("record_ts")
    return scanned.select(
        "partition",
        "offset",
        "did",
        F.col("m_eventTime.v").alias("eventTime"),
        *[F.col(f"m_{s.column}.v").alias(s.column) for s in signals],
        iso_millis(ingestion).alias("ingestion_time"),
        *keep,
    )
