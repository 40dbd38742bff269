"""A bitmap of fixed size that rules out most values absent from a set.

It only thins what is sent to an exact join: a value in the set always passes,
and at any size of the set the bitmap keeps its 2 MB.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def _slots(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return values & np.uint64(BITS - 1), (values >> np.uint64(32)) & np.uint64(BITS - 1)


def bitmap_of(values: DataFrame, column: str) -> np.ndarray:
    """The bitmap of a column of well-spread 64-bit hashes; gathers at most BITS / 64 rows."""
    slots = F.array(F.col(column).bitwiseAND(BITS - 1), F.shiftrightunsigned(column, 32).bitwiseAND(BITS - 1))
    cells = (
        values.select(F.explode(slots).alias("slot"))
        .groupBy(F.shiftright("slot", 6).alias("cell"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))
        .toPandas()
    )
    bitmap = np.zeros(BITS // 64, np.int64)
    bitmap[cells["cell"].to_numpy(np.int64)] = cells["bits"]
    return bitmap.view(np.uint64)


def may_hold(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """False only for values that are surely not in the set."""
    found = np.ones(len(values), bool)
    for slot in _slots(values):
        found &= (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
    return found
