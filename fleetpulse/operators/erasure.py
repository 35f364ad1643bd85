"""Leaves out everything that tables say about given devices.

Device ids are compared as exact text.  All other rows stay as they are, with
null keys, null values and exact copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.operators.codec import with_fields


def _listed(did: Column, dids: Sequence[str]) -> Column:
    return F.coalesce(did.isin(*dids), F.lit(False))


def erase_documents(documents: DataFrame, dids: Sequence[str]) -> DataFrame:
    """Stored documents of all other devices."""
    return documents.where(~_listed(F.col("did"), dids))


def erase_records(records: DataFrame, dids: Sequence[str]) -> DataFrame:
    """Log records that neither belong to the devices nor may tell of them.

    A record goes if its key is listed, or the ``did`` of its JSON object.  Damaged
    values have no fields to go by, so any that holds a listed id in its text goes.
    """
    ids = F.array(*[F.lit(did) for did in dids]).cast("array<string>")
    mentioned = F.coalesce(F.exists(ids, lambda did: F.contains(F.col("value"), did)), F.lit(False))
    told = F.when(F.col("_valid"), _listed(F.col("did"), dids)).otherwise(mentioned)
    parsed = with_fields(records, ["did"], T.StringType())
    return parsed.where(~(_listed(F.col("key"), dids) | told)).select(*records.columns)
