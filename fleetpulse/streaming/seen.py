"""Drops copies of log records across micro-batches, with little to remember.

Offsets of a log partition come almost without gaps.  What has been seen is
therefore kept as ranges of offsets, one state entry for each block of a
partition's offsets.  The state grows with the gaps and with the number of
blocks, not with the records, and a busy partition spreads over its blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

BLOCK_OFFSETS = 1 << 16


def take_unseen(offsets: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the offsets that lie in none of the ``ranges``, each offset once,
    and the ranges with these offsets added.

    ``ranges`` has a row for the first and a row for the last offset of every range,
    in ascending order and with a gap between any two ranges.
    """
    first, last = ranges
    at = np.searchsorted(first, offsets, side="right") - 1
    seen = np.zeros(len(offsets), dtype=bool)
    seen[at >= 0] = offsets[at >= 0] <= last[at[at >= 0]]
    fresh, where = np.unique(offsets[~seen], return_index=True)
    begin, end = np.sort(np.concatenate([first, fresh])), np.sort(np.concatenate([last, fresh]))
    apart = begin[1:] > end[:-1] + 1
    merged = np.stack([begin[np.append(True, apart)], end[np.append(apart, True)]]) if len(begin) else ranges
    return np.sort(np.flatnonzero(~seen)[where]), merged


def _drop_seen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    ranges = np.frombuffer(state.get[0], dtype=np.int64).reshape(2, -1) if state.exists else np.zeros((2, 0), dtype=np.int64)
    for batch in batches:
        places, ranges = take_unseen(batch["offset"].to_numpy(dtype=np.int64), ranges)
        yield batch.iloc[places]
    state.update((ranges.tobytes(),))


def distinct_offsets(stream: DataFrame, block_offsets: int = BLOCK_OFFSETS) -> DataFrame:
    """Each record of a log stream once, whatever batches its copies come in.

    Records have a partition and an offset, which are never null.  All other
    columns are text or timestamps and stay as they are.
    """
    times = [field.name for field in stream.schema if isinstance(field.dataType, T.TimestampType)]
    # As text, times keep their microseconds under any session time zone.
    sent = stream.withColumns({name: F.unix_micros(name).cast("string") for name in times})
    blocks = sent.withColumn("_block", F.floor(F.col("offset") / block_offsets))
    kept = blocks.groupBy("partition", "_block").applyInPandasWithState(
        _drop_seen, blocks.schema, "ranges binary", "append", GroupStateTimeout.NoTimeout
    )
    return kept.drop("_block").withColumns({name: F.timestamp_micros(F.col(name).cast("long")) for name in times})
