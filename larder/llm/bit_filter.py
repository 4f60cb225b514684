"""A filter of fixed size for keys that may have a partner in another table.

It keeps rows without a partner out of a shuffle. Some pass by chance, the more
the fuller the filter is, so it never replaces the join that follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
#: Bits in one value of Spark's bitmap functions.
BITMAP = 32768


def bit_filter(rows: DataFrame, key: Column) -> np.ndarray:
    """``BITS`` bits, set at ``key mod BITS`` of each row; ``key`` is a well-spread long."""
    bit = F.pmod(key, F.lit(BITS)) + 1
    maps = (
        rows.groupBy(F.bitmap_bucket_number(bit).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
        .where("bucket is not null")
        .collect()
    )  # at most BITS / BITMAP rows
    out = np.zeros(BITS // 8, np.uint8)
    for r in maps:
        at = (r.bucket - 1) * BITMAP // 8
        out[at : at + BITMAP // 8] = np.frombuffer(r.bits, np.uint8)
    return out


def may_match(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's bit is set."""
    bit = keys.astype(np.int64, copy=False) % BITS
    return (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
