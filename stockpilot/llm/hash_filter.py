"""A fixed-size filter that tells which hashes are surely absent from a table.

The filter is one bit array (a Bloom filter with one hash function).  Its
size is a parameter and does not grow with the table, so it can be sent to
every executor.  It only saves work: a hash that it lets through wrongly
is removed by the exact join that follows, and a hash in the table always
passes.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PART_BITS = 32768


def build(df: DataFrame, column: str, log2_bits: int) -> np.ndarray:
    """Bits of all values of a long column, as 2 ** (log2_bits - 3) bytes."""
    place = F.col(column).bitwiseAND((1 << log2_bits) - 1) + 1
    parts = (df.select(F.bitmap_bucket_number(place).alias("part"),
                       F.bitmap_bit_position(place).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")))
    found = np.zeros((1 << log2_bits) // 8, dtype=np.uint8)
    for row in parts.collect():
        at = (row["part"] - 1) * _PART_BITS // 8
        found[at:at + len(row["bits"])] = np.frombuffer(row["bits"], dtype=np.uint8)
    return found


def passes(found: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the table that `found` was built from."""
    place = hashes.view(np.uint64) & np.uint64(len(found) * 8 - 1)
    return (found[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
