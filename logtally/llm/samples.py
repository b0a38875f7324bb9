"""Bounded samples by key: the keys are chosen before any text is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sampled_keys(rows: DataFrame, key: str, size: int) -> DataFrame:
    """Up to `size` different values of `key` in a column of that name, those of least hash; nulls are left out.

    The least hashes of n keys lie in about the first size / n of their range, so only keys from there are sorted.
    """
    keys = rows.where(F.col(key).isNotNull()).select(F.col(key), F.xxhash64(key).alias("rank")).distinct().checkpoint()
    reach = int(2**64 * (size + 8 * size**0.5 + 20) / max(keys.count(), 1)) - 2**63
    return keys.where(F.col("rank") <= min(reach, 2**63 - 1)).orderBy("rank", key).limit(size).select(key)
