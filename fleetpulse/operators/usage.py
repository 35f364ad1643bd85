"""How vehicles are used: trips, charging sessions, faults, hours of use and daily figures.

All read each event once, as its last delivery, in the order in which events
happened.  A vehicle's events are never all in one task: what was known before an
event comes from running maxima over hours (see ``state.running_max``), and daily
figures carry one small row per vehicle and day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.config import SIGNALS
from fleetpulse.functions.time import utc_date
from fleetpulse.operators import codec, history
from fleetpulse.operators.state import EVENT_TIME, order_columns, ranked, running_max, with_chunks, with_event_ts, with_readings

_ORDER = order_columns(EVENT_TIME)
_DAY_MICROS = 86_400_000_000
_HOUR_MICROS = 3_600_000_000


def kept_readings(events: DataFrame) -> DataFrame:
    """The last delivery of every event of a known device, with its readings and
    the instant it happened (``event_ts``)."""
    kept = history.one_per_key(codec.normalize(events), "last", with_order=True)
    return with_event_ts(with_readings(kept.where(F.col("did").isNotNull()), "sensor_name"))


def _in_chunks(readings: DataFrame, chunk_seconds: int) -> DataFrame:
    """The readings, each device's spread over tasks by the time they happened."""
    return with_chunks(readings, chunk_seconds, None, at="event_ts").repartition("did", "_chunk")


def _between(rows: Column, start: Column) -> Column:
    """Difference of two ranked odometer readings, in km."""
    return rows["v"] - start["v"]


def trips(readings: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Trips of every device: did, partition and offset of the first record,
    start_ts, end_ts (null while the trip goes on), distance_km and max_speed.

    A trip starts where the ignition is on after being off or unknown, and ends
    where it is next off.  Other ignition readings count as none.
    """
    rows = _in_chunks(readings, chunk_seconds)
    ignition = F.when(F.col("ignition").isin(0, 1), F.col("ignition"))
    here = F.struct(*_ORDER)
    known = running_max(rows, ["did"], _ORDER, "_chunk", {"before": ranked(ignition, _ORDER)}, include_current=False)
    was_on = F.coalesce(F.col("before.v"), F.lit(0)) == 1
    starts, ends = (ignition == 1) & ~was_on, (ignition == 0) & was_on
    marked = running_max(
        known.withColumns({"ends": F.coalesce(ends, F.lit(False)), "starts": F.coalesce(starts, F.lit(False))}),
        ["did"],
        _ORDER,
        "_chunk",
        {"start": F.when(F.col("starts"), here), "off": F.when(ignition == 0, here)},
    )
    is_on = F.col("start").isNotNull() & F.coalesce(F.col("off") < F.col("start"), F.lit(True))
    odometer = ranked(F.col("odo"), _ORDER)
    found = marked.where(is_on | F.col("ends")).groupBy("did", "start").agg(
        F.max(F.when(F.col("ends"), F.col("event_ts"))).alias("end_ts"),
        F.max(odometer).alias("last"),
        F.min(odometer).alias("first"),
        F.max("speed").alias("max_speed"),
    )
    return found.select(
        "did",
        "start.partition",
        "start.offset",
        F.col("start.event_ts").alias("start_ts"),
        "end_ts",
        _between(F.col("last"), F.col("first")).alias("distance_km"),
        "max_speed",
    )


def daily_usage(readings: DataFrame) -> DataFrame:
    """Figures of every device and UTC day with events: did, day, events,
    distance_km, max_speed and min_soc.

    A day's distance starts at the last odometer reading of an earlier day, so a
    device's distances add up to all that it drove.
    """
    odometer = ranked(F.col("odo"), _ORDER)
    days = readings.groupBy("did", utc_date(F.col("event_ts")).alias("day")).agg(
        F.count("*").alias("events"),
        F.max(odometer).alias("last"),
        F.min(odometer).alias("first"),
        F.max("speed").alias("max_speed"),
        F.min("soc").alias("min_soc"),
    )
    earlier = Window.partitionBy("did").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.last("last", ignorenulls=True).over(earlier), F.col("first"))
    return days.select("did", "day", "events", _between(F.col("last"), start).alias("distance_km"), "max_speed", "min_soc")


def charging_sessions(readings: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """Stretches over which a device's state of charge rose: did, partition and
    offset of the start record, start_ts, end_ts, soc_start, soc_end and odo, the
    last odometer reading before the start.

    A stretch ends where a reading is lower than the one before.  Charging lasts from
    its last record with the lowest reading to its first with the highest, so
    waiting at either level doesn't count.  Readings outside 0 to 100 are none.
    """
    rows = _in_chunks(readings, chunk_seconds)
    soc = F.when(F.col("soc").between(0, 100), F.col("soc"))
    measures = {"before": ranked(soc, _ORDER), "odometer": ranked(F.col("odo"), _ORDER)}
    charges = running_max(rows, ["did"], _ORDER, "_chunk", measures, include_current=False).where(soc.isNotNull())
    falls = F.col("before").isNull() | (F.col("soc") < F.col("before.v"))
    marked = running_max(charges, ["did"], _ORDER, "_chunk", {"stretch": F.when(falls, F.struct(*_ORDER))})
    # The greatest of these is the last record with the lowest charge, the least the
    # first with the highest.
    level = F.struct((-F.col("soc")).alias("level"), *_ORDER, "soc", F.col("odometer.v").alias("odo"))
    found = marked.groupBy("did", "stretch").agg(F.max(level).alias("start"), F.min(level).alias("end"))
    return found.where(F.col("end.soc") > F.col("start.soc")).select(
        "did",
        "start.partition",
        "start.offset",
        F.col("start.event_ts").alias("start_ts"),
        F.col("end.event_ts").alias("end_ts"),
        F.col("start.soc").alias("soc_start"),
        F.col("end.soc").alias("soc_end"),
        "start.odo",
    )


def freeze_frames(readings: DataFrame, faults: Sequence[str], chunk_seconds: int = 3600) -> DataFrame:
    """What was known of a vehicle when it reported a fault, one row per event named
    in ``faults``: its record, did, event_ts and code, then each signal's last reading
    and the time of that reading.

    Late events count by the time they happened, not by their arrival.
    """
    last = {f"last_{s.column}": ranked(F.col(s.column), _ORDER) for s in SIGNALS}
    known = running_max(_in_chunks(readings, chunk_seconds), ["did"], _ORDER, "_chunk", last)
    frame = []
    for s in SIGNALS:
        frame += [F.col(f"last_{s.column}.v").alias(s.column), F.col(f"last_{s.column}.o0").alias(f"{s.column}_ts")]
    return known.where(F.col("sensor_name").isin(*faults)).select(
        "partition", "offset", "did", "event_ts", F.col("string_value").alias("code"), *frame
    )


def _day_of(micros: Column) -> Column:
    """Days from 1970 to an instant, in UTC."""
    return ((micros - F.pmod(micros, F.lit(_DAY_MICROS))) / _DAY_MICROS).cast("long")


def utilisation(
    readings: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None, chunk_seconds: int = 3600
) -> DataFrame:
    """Hours a device was driving, idling, parked or in an unknown mode, per UTC day
    from ``first_day`` to ``last_day`` (None: no limit).

    The time between two events has the mode that the device's last ignition and
    speed readings gave at the first.  Days without such time have no row.
    """
    ignition = F.when(F.col("ignition").isin(0, 1), F.col("ignition"))
    measures = {
        "previous": F.struct(*_ORDER),
        "key": ranked(ignition, _ORDER),
        "pace": ranked(F.col("speed"), _ORDER),
    }
    spans = running_max(_in_chunks(readings, chunk_seconds), ["did"], _ORDER, "_chunk", measures, include_current=False)
    mode = (
        F.when(F.col("key.v") == 0, "parked")
        .when((F.col("key.v") == 1) & (F.col("pace.v") > 0), "driving")
        .when((F.col("key.v") == 1) & (F.col("pace.v") <= 0), "idling")
        .otherwise("unknown")
    )
    begin, end = F.unix_micros("previous.event_ts"), F.unix_micros("event_ts")
    epoch = dt.date(1970, 1, 1)
    if first_day:
        begin = F.greatest(begin, F.lit((first_day - epoch).days * _DAY_MICROS))
    if last_day:
        end = F.least(end, F.lit(((last_day - epoch).days + 1) * _DAY_MICROS))
    spans = spans.where(F.col("previous").isNotNull()).select("did", mode.alias("mode"), begin.alias("begin"), end.alias("end"))
    days = spans.where("begin < end").withColumn("day", F.explode(F.sequence(_day_of(F.col("begin")), _day_of(F.col("end") - 1))))
    midnight = F.col("day") * _DAY_MICROS
    spent = F.least(F.col("end"), midnight + _DAY_MICROS) - F.greatest(F.col("begin"), midnight)
    modes = ("driving", "idling", "parked", "unknown")
    hours = [(F.sum(F.when(F.col("mode") == m, spent).otherwise(0)) / _HOUR_MICROS).alias(f"{m}_hours") for m in modes]
    return days.groupBy("did", F.date_from_unix_date(F.col("day").cast("int")).alias("day")).agg(*hours)
