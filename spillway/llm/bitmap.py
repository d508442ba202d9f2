"""A bitmap over the low bits of 64-bit hashes: a filter of fixed size that lets no wanted value slip."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def build(hashes: DataFrame) -> np.ndarray:
    """The bitmap of a table's column `hash` (long). However large the table, 2**21 rows reach the driver at most."""
    slot = F.col("hash").bitwiseAND((1 << BITS) - 1)
    words = (
        hashes.select(F.shiftright(slot, 5).alias("at"), F.expr("shiftleft(1L, int(hash & 31))").alias("bit"))
        .groupBy("at")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    out = np.zeros(1 << BITS - 5, np.uint32)
    out[words["at"].to_numpy()] = words["bits"].to_numpy()
    return out


def contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    slot = hashes.astype(np.int64) & ((1 << BITS) - 1)
    return (bitmap[slot >> 5] >> (slot & 31).astype(np.uint32) & 1).astype(bool)
