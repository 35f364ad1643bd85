"""Idempotent history: one document per business key (did, sensor_name, timestamp).

Redelivered events share a business key.  The sink replaces a stored
document on a key match, so the last delivery in arrival order wins; the
"never overwrite" rule keeps the first one instead.  Both are a single
aggregation by key over the maximum (or minimum) of a struct that orders by
arrival and carries the document, so copies, redeliveries and the order of
the input rows cannot change the result, and partial aggregation absorbs a
key that is delivered very many times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.config import HISTORY_COLUMNS, HISTORY_KEY

_ORDER = ("record_ts", "partition", "offset")


def _document(columns: Sequence[str] = HISTORY_COLUMNS) -> list[Column]:
    return [F.col(c).alias(f"d_{c}") for c in columns]


def _unpack(df: DataFrame, struct_col: str, columns: Sequence[str] = HISTORY_COLUMNS) -> DataFrame:
    return df.select(*[F.col(f"{struct_col}.d_{c}").alias(c) for c in columns])


def one_per_key(
    normalized: DataFrame,
    keep: str = "last",
    keys: Sequence[str] = HISTORY_KEY,
    with_order: bool = False,
) -> DataFrame:
    """History documents of normalized events, one per business key.

    ``keep="last"`` keeps the latest delivery in arrival order (what a
    replace-on-key sink stores); ``keep="first"`` keeps the earliest.
    Keys compare null-safely and as exact text.  ``with_order`` also returns
    the arrival position of the kept delivery, so that results of separate
    batches can be merged later.
    """
    columns = (*_ORDER, *HISTORY_COLUMNS) if with_order else HISTORY_COLUMNS
    ranked = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(_ORDER)], *_document(columns))
    if keep == "last":
        agg = F.max(ranked)
    elif keep == "first":
        agg = F.min(ranked)
    else:
        raise ValueError(f"keep must be 'last' or 'first', not {keep!r}")
    return _unpack(normalized.groupBy(*keys).agg(agg.alias("doc")), "doc", columns)


def fold(
    stored: DataFrame,
    deliveries: DataFrame,
    keep: str = "last",
    keys: Sequence[str] = HISTORY_KEY,
    with_order: bool = False,
) -> DataFrame:
    """One document per business key from stored documents and deliveries.

    ``keep="last"``: a key with deliveries takes the whole latest one in
    arrival order, nulls included; other stored documents are kept.
    ``keep="first"``: stored documents never change, and a key the store
    lacks takes its earliest delivery.  Stored rows and deliveries are folded
    in one aggregation, so the merge costs a single shuffle.  ``with_order``
    also returns ``stored`` and the arrival position of every kept
    delivery, so the result can itself be folded with later deliveries.
    """
    no_order = [
        F.lit(None).cast("timestamp").alias("record_ts"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
    ]
    old = stored.select(F.lit(True).alias("is_stored"), *no_order, *[F.col(c) for c in HISTORY_COLUMNS])
    new = deliveries.select(
        F.lit(False).alias("is_stored"), *[F.col(c) for c in _ORDER], *[F.col(c) for c in HISTORY_COLUMNS]
    )
    both = old.unionByName(new)
    ordered = [F.col(c).alias(f"o{i}") for i, c in enumerate(_ORDER)]
    document = _document((*_ORDER, *HISTORY_COLUMNS))
    if keep == "last":
        newest = F.max(F.struct((~F.col("is_stored")).alias("t"), *ordered, *document)).alias("doc")
        folded = both.groupBy(*keys).agg(newest)
        pick = {c: F.col(f"doc.d_{c}") for c in (*_ORDER, *HISTORY_COLUMNS)}
        is_stored = ~F.col("doc.t")
    elif keep == "first":
        kept = F.max(F.when(F.col("is_stored"), F.struct(*document))).alias("kept")
        first = F.min(F.when(~F.col("is_stored"), F.struct(*ordered, *document))).alias("first")
        folded = both.groupBy(*keys).agg(kept, first)
        is_stored = F.col("kept").isNotNull()
        pick = {
            c: F.when(is_stored, F.col(f"kept.d_{c}")).otherwise(F.col(f"first.d_{c}"))
            for c in (*_ORDER, *HISTORY_COLUMNS)
        }
    else:
        raise ValueError(f"keep must be 'last' or 'first', not {keep!r}")
    # Keys come from the grouping, so that filters on them reach the files.
    columns = [F.col(c) if c in keys else pick[c].alias(c) for c in HISTORY_COLUMNS]
    if with_order:
        return folded.select(is_stored.alias("stored"), *[pick[c].alias(c) for c in _ORDER], *columns)
    return folded.select(*columns)


def merge_into(stored: DataFrame, normalized: DataFrame, keys: Sequence[str] = HISTORY_KEY) -> DataFrame:
    """Upsert the latest delivery of each key into a stored history."""
    return fold(stored, normalized, "last", keys)


def insert_if_absent(stored: DataFrame, normalized: DataFrame, keys: Sequence[str] = HISTORY_KEY) -> DataFrame:
    """Add the first delivery of each key the stored history lacks; stored
    documents are never changed."""
    return fold(stored, normalized, "first", keys)


def with_document_id(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Attach ``_id``, a struct of the given fields, replacing any existing id."""
    base = df.drop("_id") if "_id" in df.columns else df
    return base.withColumn("_id", F.struct(*[F.col(f) for f in fields]))
