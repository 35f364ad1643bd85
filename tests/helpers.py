"""Building small envelope logs for tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.sources.log import ENVELOPE_SCHEMA, envelope

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """An aware UTC datetime from ISO text ending in Z."""
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def log_of(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Envelope rows (key, value, partition, offset, record time) as a log.

    ``value`` may be a dict (serialized as JSON) or raw text.
    """
    data = [
        (k, json.dumps(v) if isinstance(v, dict) else v, p, o, ts(t) if isinstance(t, str) else t)
        for k, v, p, o, t in rows
    ]
    return envelope(spark.createDataFrame(data, ENVELOPE_SCHEMA))


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    cols = columns or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
