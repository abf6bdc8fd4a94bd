"""Picking the rows whose key is on a list, or is not."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hirelens.session import cut_lineage


def listed(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """``df`` joined to the distinct values of the one column of ``keys``.

    The list is written first, so Spark knows its size when it plans the join.
    """
    return df.join(cut_lineage(keys.distinct(), "keys"), keys.columns, how)
