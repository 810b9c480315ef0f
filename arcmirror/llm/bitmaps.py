"""Bitmaps of fixed size that tell tasks which hashes may matter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap, as a power of two (16 MB).
BITS = 27


def bitmap_of(bits: DataFrame) -> np.ndarray:
    """The bitmap in which the numbers in the column ``bit`` (0 to 2**BITS - 1) are
    set.  Spark builds it in parts of 4 KB, so the driver never holds more than the
    bitmap itself."""
    numbers = bits.select((F.col("bit").cast("long") + 1).alias("bit"))
    parts = numbers.groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = np.zeros((2**(BITS - 15), 4096), np.uint8)
    for row in parts.toLocalIterator():
        bitmap[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return bitmap.ravel()


def is_set(bitmap: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """A flag for each of ``bits`` (uint64)."""
    return (bitmap[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
