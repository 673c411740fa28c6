"""Hashed byte n-grams of texts, and bounded samples of labelled rows to learn from."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Odd factors that mix the bytes of an n-gram.
FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def gram_ids(data: np.ndarray, length: int, bits: int) -> np.ndarray:
    """A number below ``2 ** bits`` for each run of ``length`` bytes (4 at most)."""
    if len(data) < length:
        return np.empty(0, np.uint32)
    size = len(data) - length + 1
    mixed = np.zeros(size, np.uint32)
    for i in range(length):
        mixed = (mixed ^ data[i:i + size]) * FACTORS[i]
        mixed ^= mixed >> np.uint32(15)
    return mixed >> np.uint32(32 - bits)


def fold(key: str, folds: int) -> Column:
    """A row's fold, from the CRC-32 of its key as text; a NULL key is in fold 0."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def bounded_sample(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of (key, label) for each label at most, picked by a hash of the key."""
    counts = rows.groupBy(F.col(label).alias("_label")).agg((F.lit(float(most)) / F.count("*")).alias("_share"))
    chance = F.shiftrightunsigned(F.xxhash64(key), 12) / 2.0 ** 52
    return rows.join(counts, F.col(label) == F.col("_label")).where(chance < F.col("_share")).select(key, label)
