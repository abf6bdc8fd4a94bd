"""The rare/common split of weighted term matching equals a brute-force sum, ties included."""

import random

import pytest


def test_sparse_top_k_is_the_same_however_many_rows_are_multiplied_at_once(spark):
    from hirelens.operators.vectors import top_k_dot

    rows = [(i, [i % 5, 5 + i % 3], [1.0, 1.0 + i % 4]) for i in range(40)]
    side = spark.createDataFrame(rows, "a long, at array<long>, vector array<double>")
    got = {(r.a, r["rank"]): r.b for r in top_k_dot(side, side.withColumnRenamed("a", "b"), 4, "a", "b", at="at", block_rows=7).collect()}
    want = {}
    for a, at, v in rows:
        dots = [(-sum(x * y for i, x in zip(at, v) for j, y in zip(at2, v2) if i == j), b) for b, at2, v2 in rows]
        want |= {(a, n): b for n, (dot, b) in enumerate(sorted(dots)[:4], 1) if dot < 0}
    assert got == want
