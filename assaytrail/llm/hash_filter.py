"""A set of 64-bit hashes as one bitmap of fixed size, for tasks to test whole arrays against.

However many hashes go in, the bitmap takes 16 MB. It may let others through, but
never turns a member away, so what passes must be told apart later.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 27
_PAGE = 4096  # bytes of one of Spark's bitmaps


def build_filter(hashes: DataFrame) -> np.ndarray:
    """The bitmap (as bytes) of the only column of `hashes`, a long; NULL is left out."""
    slot = F.pmod(F.col(hashes.columns[0]), F.lit(BITS)) + 1  # Spark's bitmaps count from 1
    slots = hashes.select(slot.alias("slot")).where("slot is not null")
    pages = slots.groupBy(F.bitmap_bucket_number("slot").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    found = np.zeros(BITS // 8, np.uint8)
    for page, bits in pages.collect():
        found[(page - 1) * _PAGE : page * _PAGE] = np.frombuffer(bits, np.uint8)
    return found


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of `hashes` (unsigned) may be in the set."""
    slot = hashes & np.uint64(BITS - 1)
    return (bitmap[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
