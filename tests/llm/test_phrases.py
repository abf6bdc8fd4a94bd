"""Collocations against counting every phrase in plain Python.  All texts are made up here."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from hirelens.llm import phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, support, longest, percent, top):
    counts, n = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            counts.update((lang, *w[i: i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
    frequent = {p: c for p, c in counts.items() if c >= support}
    found = []
    for p, a in frequent.items():
        lang, w = p[0], p[1:]
        inside = any(q[0] == lang and len(q) > len(p) and 100 * c >= percent * a and any(q[i: i + len(w)] == w for i in range(1, len(q)))
                     for q, c in frequent.items())
        if len(w) > 1 and not inside:
            cuts = [(1000 * a * n[lang] // (frequent[p[: k + 1]] * frequent[(lang, *w[k:])]), k) for k in range(1, len(w))]
            score, k = min(cuts)
            found.append((lang, " ".join(w), a, frequent[p[: k + 1]], frequent[(lang, *w[k:])], n[lang], score))
    found.sort(key=lambda r: (r[0], -r[6], -r[2], r[1].encode()))
    ranks = Counter()
    return [(*r, ranks[r[0]]) for r in found if not ranks.update([r[0]]) and ranks[r[0]] <= top]


def made_up_rows():
    rng = random.Random(7)
    rows = [(None, None), ("en", ""), ("en", " .,; \n"), (None, "É é A a É é"), ("en", "ab " * 3000)]
    for _ in range(400):
        lang = rng.choice(["en", "en", "fr", None, "und"])
        w = [rng.choice(["the", "The", "of", "new", "York", "city", "é日", "x", f"w{rng.randrange(50)}"]) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(3)):
            w.insert(rng.randrange(len(w) + 1), "as far as I know")
        rows.append((lang, "".join(x + rng.choice([" "] * 12 + ["\t", " , ", ".", "\n", "! "]) for x in w)))
    return rows


@pytest.mark.parametrize(("support", "longest", "percent", "top", "shard_bytes", "bits"), [
    (10, 5, 100, 2000, 32 << 20, 1 << 26), (25, 5, 60, 7, 1, 1 << 26), (12, 3, 100, 50, 2_000, 64), (3, 2, 100, 2000, 500, 1 << 20),
])
def test_collocations_match_plain_counting(spark, support, longest, percent, top, shard_bytes, bits):
    """Whatever the shards, and with a filter that lets nearly everything through."""
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, `a.b` string").repartition(5)
    found = phrases.collocations(docs, support, longest, percent, top, shard_bytes=shard_bytes, filter_bits=bits).orderBy("lang", "rank").collect()
    assert [tuple(r[c] for c in ("lang", "phrase", "a", "l", "r", "n", "score", "rank")) for r in found] == plain(rows, support, longest, percent, top)


def test_scores_beyond_64_bits(spark):
    value = spark.sql("select (cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0))) "
                      "from values (7000000000001L, 90000000000003L, 80000000000L, 7000000000005L) as t(a, n, l, r)").first()[0]
    assert value == 1000 * 7000000000001 * 90000000000003 // (80000000000 * 7000000000005)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string"), top=5).collect() == []


def test_shards_count_only_what_can_be_frequent(spark):
    """A phrase with a rare word is counted in no shard, however many shards hold the phrase."""
    docs = spark.createDataFrame([("en", f"old town rare{i}") for i in range(8)], "lang string, text string").repartition(8)
    words = spark.createDataFrame([("en", "old"), ("en", "town")], "lang string, phrase string")
    known = phrases._filter(words, 1, 1000, 1 << 20)
    rows = phrases._shard_counts(docs, 2, known, 1).collect()
    assert {r.phrase for r in rows} == {"old town"} and sum(r.n for r in rows) == 8
    assert np.bitwise_count(known).sum() == 2
