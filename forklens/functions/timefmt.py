"""Time arithmetic on wall-clock (timestamp_ntz) columns.

Stored times are UTC without a zone.  Differences are taken with
``timestampdiff`` on the NTZ values directly, so the session time zone and
its daylight-saving rules never enter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: str, end: str) -> Column:
    """end - start in microseconds."""
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def floor_div(micros: Column, unit_micros: int) -> Column:
    """Whole units, rounded down (toward minus infinity)."""
    return F.floor(micros / F.lit(unit_micros)).cast("bigint")
