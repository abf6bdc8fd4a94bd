"""Connected components of a link table, found by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.session import cut_lineage


def _to_smallest(links: DataFrame) -> DataFrame:
    """(node, other, least): links seen from ``node``, with the smallest node among it and its neighbours.

    The minimum is combined before the shuffle, so a node with very many links
    costs one row per task; the join back is a plain equi-join that can be split.
    """
    least = links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return links.join(least, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", "other").union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _to_smallest(both).where(F.col("other") > F.col("node")).select(
        F.col("other").alias("node"), F.col("least").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    joined = _to_smallest(down)
    return joined.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
        joined.select("node", F.col("least").alias("other")))


def components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """(node, component): every linked node and the smallest node it is connected with.

    ``links`` has columns ``a`` and ``b``.  Nodes without links are left out.
    Each round is written to the shared folder; the rounds needed grow with
    the logarithm of the largest component.
    """
    edges = cut_lineage(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                        .where(F.col("a") != F.col("b")).distinct(), "links")
    before = None
    for _ in range(max_rounds):
        for star in (_large_star, _small_star):
            edges = star(edges).where(F.col("node") != F.col("other")).distinct()
        edges = cut_lineage(edges, "stars")
        now = edges.agg(F.count("*"), F.sum(F.shiftright(F.xxhash64("node", "other"), 20))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).union(roots)
