"""Score helpers for ranked lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scale_into_five(x: Column, lo: Column, hi: Column) -> Column:
    """Map raw scores of one retained list into (0, 5]: ``5 (x - lo + 1) / (hi - lo + 1)``.

    The list's largest score maps to 5; equal scores all give 5.
    """
    return F.lit(5.0) * (x - lo + F.lit(1.0)) / (hi - lo + F.lit(1.0))
