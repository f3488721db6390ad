"""Bit tables: sets of 64-bit hashes in fixed space, for filters inside scans.

A table may hold a value that was never put in, never the other way round.  So it
only spares rows the way to an exact join, and its size does not depend on the data's.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame


def bit_table(values: DataFrame, bits: int) -> np.ndarray:
    """A table of 2^bits bits with one set for each ``h``; at most 2^bits / 64 rows are collected."""
    cells = values.selectExpr(f"shiftrightunsigned(h, {64 - bits}) AS place").groupBy("place").count()
    cells = cells.selectExpr("shiftright(place, 6) AS cell", "shiftleft(1L, cast(place & 63 AS int)) AS bit")
    found = cells.groupBy("cell").agg({"bit": "bit_or"}).toDF("cell", "value").toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[found["cell"].to_numpy()] = found["value"].to_numpy()
    return table.view(np.uint64)


def holds(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash's bit is set."""
    place = hashes >> np.uint64(64 - (len(table).bit_length() + 5))
    return (table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)) == 1
