"""How long events take from the vehicle to receipt and from receipt to the log.

Percentiles are exact.  Delays are counted per value, which merges before the
shuffle, and then looked up in two steps: counts of wide ranges of delays tell the
range that holds a percentile, and only that range is put in order.  So a group of
any size is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.time import iso_instant, utc_date

PERCENTS = (50, 95, 99)
# Width of a range of delays: about 17 minutes.
RANGE_MS = 1 << 20
GROUP = ("day", "name", "stage")


def _delay_ms(later: Column, earlier: Column) -> Column:
    """Milliseconds between two instants, rounded down."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return ((micros - F.pmod(micros, F.lit(1000))) / 1000).cast("long")


def delivery_delays(events: DataFrame) -> DataFrame:
    """Two rows per decoded record: day, name, stage and delay_ms (null if unknown)."""
    sent, received = iso_instant(F.col("eventTime")), iso_instant(F.col("receivedTime"))
    stages = F.array(
        F.struct(F.lit("upload").alias("stage"), _delay_ms(received, sent).alias("delay_ms")),
        F.struct(F.lit("ingest").alias("stage"), _delay_ms(F.col("record_ts"), received).alias("delay_ms")),
    )
    return events.select(utc_date(F.col("record_ts")).alias("day"), "name", F.inline(stages))


def latency_report(delays: DataFrame) -> DataFrame:
    """Number of records, missing delays, percentiles and greatest delay per day,
    name and stage."""
    counts = delays.groupBy(*GROUP, "delay_ms").agg(F.count("*").alias("n"))
    wide = F.floor(F.col("delay_ms") / RANGE_MS).alias("wide")
    totals = counts.groupBy(*GROUP).agg(
        F.sum("n").alias("records"),
        F.coalesce(F.sum(F.when(F.col("delay_ms").isNull(), F.col("n"))), F.lit(0)).alias("missing"),
        F.max("delay_ms").alias("max_ms"),
    )
    known = counts.where(F.col("delay_ms").isNotNull()).select(*GROUP, wide, "delay_ms", "n")
    whole = Window.partitionBy(*GROUP)
    upto = whole.orderBy("wide").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranges = known.groupBy(*GROUP, "wide").agg(F.sum("n").alias("in_range")).select(
        "*", (F.sum("in_range").over(upto) - F.col("in_range")).alias("before"), F.sum("in_range").over(whole).alias("all")
    )
    percent = F.explode(F.array(*map(F.lit, PERCENTS))).alias("percent")
    # The delay that is this many places from the least one, rounded up.
    rank = F.ceil(F.col("all") * F.col("percent") / 100)
    sought = ranges.select("*", percent).withColumn("rank", rank).where("before < rank AND rank <= before + in_range")
    places = sought.select(*[F.col(c).alias(f"of_{c}") for c in (*GROUP, "wide")], "percent", (F.col("rank") - F.col("before")).alias("rank"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in (*GROUP, "wide")]
    inside = Window.partitionBy(*GROUP, "wide", "percent").orderBy("delay_ms").rowsBetween(Window.unboundedPreceding, 0)
    found = (
        known.join(places, same)
        .select(*GROUP, "delay_ms", "percent", "rank", F.sum("n").over(inside).alias("upto"))
        .where("upto >= rank")
        .groupBy(*[F.col(c).alias(f"of_{c}") for c in GROUP])
        .agg(*[F.min(F.when(F.col("percent") == p, F.col("delay_ms"))).alias(f"p{p}_ms") for p in PERCENTS])
    )
    return totals.join(found, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in GROUP], "left").select(
        *GROUP, "records", "missing", *[f"p{p}_ms" for p in PERCENTS], "max_ms"
    )
