"""A set of 64-bit hashes as one bit for each value of their leading bits: small, whatever the size of the set."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Leading bits that a table tells apart. It takes 8 MB whatever it holds.
TABLE_BITS = 26


def bit_table(hashes: DataFrame, column: str, bits: int = 64) -> np.ndarray:
    """The table of the hashes in ``column``, which have ``bits`` bits each.

    It can hold hashes that the column has not, never miss one that it has. Spark sets the bits; the driver
    gets at most a million words of 64.
    """
    kept = min(TABLE_BITS, bits)
    place = F.shiftrightunsigned(F.col(column), bits - kept)
    words = hashes.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(max(1, (1 << kept) >> 6), np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint64)


def may_hold(table: np.ndarray, hashes: np.ndarray, bits: int = 64) -> np.ndarray:
    """Whether each hash may be in the table; False is certain."""
    place = hashes >> np.uint64(bits - min(TABLE_BITS, bits))
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
