"""Periodic runs against plain search over all stretches.  All texts are made up here."""

import random
import re

import numpy as np

from hirelens.llm.common_prefixes import CommonPrefixes
from hirelens.llm.periodic_runs import MIN_PERIODS, MIN_WORDS, find_runs, strongest


def plain_runs(w):
    found = {}
    for p in range(1, len(w) // MIN_PERIODS + 1):
        at = 0
        while at + p < len(w):
            end = at
            while end + p < len(w) and w[end] == w[end + p]:
                end += 1
            if end > at and end + p - at >= max(MIN_WORDS, MIN_PERIODS * p):
                found.setdefault((at, end + p), p)
            at = end + 1
    return sorted((s, e - s, p) for (s, e), p in found.items())


def plain_collapsed(w, runs):
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(x for i, x in enumerate(w) if i not in dropped)


def test_common_prefixes_match_plain_comparison():
    rng = np.random.default_rng(1)
    for n, k in [(1, 1), (2, 1), (40, 1), (300, 2), (700, 3), (500, 200)]:
        letters = rng.integers(0, k, n)
        letters[n // 2:] = letters[: n - n // 2]
        i, j = rng.integers(0, n + 1, (2, 2000))
        i, j = i[i != j], j[i != j]
        found = CommonPrefixes(letters).lengths(i, j)
        for a, b, length in zip(i.tolist(), j.tolist(), found.tolist()):
            x, y = letters[a:], letters[b:]
            m = min(len(x), len(y))
            differ = np.flatnonzero(x[:m] != y[:m])
            assert length == (differ[0] if len(differ) else m)


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", " a\ta\na a a  a b", "x y " * 40 + "x", "é ü é ü é ü é ü"]
    for _ in range(400):
        w = [rng.choice("abc") for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            at, p = rng.randrange(len(w) + 1), rng.randrange(1, 9)
            w[at:at] = (w[at: at + p] or ["z"]) * rng.randrange(2, 8)
        texts.append(" ".join(w))
    texts += [texts[-1], "long " * 30_000, " ".join(str(i % 301) for i in range(1_500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").selectExpr("id", "text", "'x' as RUNS")
    found = find_runs(docs)
    assert [c.lower() for c in found.columns] == ["id", "text", "runs", "collapsed"]
    for row in found.withColumn("best", strongest(found["runs"])).collect():
        w = re.findall(r"[^\x20\x09-\x0D]+", texts[row.id] or "")
        runs = [tuple(r) for r in row.runs]
        if row.id == len(texts) - 2:
            assert runs == [(0, 30_000, 1)] and row.collapsed == "long"
            continue
        expected = plain_runs(w)
        assert runs == expected, texts[row.id]
        assert row.collapsed == plain_collapsed(w, expected)
        most = max(expected, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (tuple(row.best) if row.best else None) == most


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id long, text string")
    assert find_runs(docs).collect() == []
