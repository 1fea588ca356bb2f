"""Stable assignment of rows to shards by jump consistent hashing.

The shard depends on the key and the number of shards alone: there is no ring
table to keep, and appending a shard moves only the share of rows that the new
shard takes (J. Lamping, E. Veach: A Fast, Minimal Memory, Consistent Hash
Algorithm, 2014).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from tessera.llm.common import gapless_rank, settle
from tessera.session import ship_package


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard from 0 to ``shards - 1`` of each unsigned 64-bit key."""
    state = keys.astype(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    ahead, moving = np.zeros(len(state), np.int64), np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = 2.0**31 / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        ahead[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of ``key``, any column that can be hashed; nulls share one shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return jump(F.xxhash64(key))


def shard_rows(df: DataFrame, key: str, order: list[str], shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` (the row's place in its shard, from 0 without
    gaps) and ``grown_shard`` (its shard once one more is appended).

    Rows with equal or null keys go to the same shard.  ``order`` names the
    columns that tell rows apart; rows equal in all of them swap slots freely.
    Pass narrow rows and join wide columns later: each row is written once."""
    ship_package(df.sparkSession)
    dealt = df.withColumns({"shard": shard_of(F.col(key), shards), "grown_shard": shard_of(F.col(key), shards + 1)})
    return gapless_rank(settle(dealt, "shards"), ["shard"], order, "slot")
