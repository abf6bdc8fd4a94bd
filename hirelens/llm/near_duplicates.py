"""Near-duplicate documents by word shingles.

Texts with equal shingle sets form classes, of which one member goes on.
Banded MinHash signatures propose candidates; each pair's signatures are
compared batch by batch, and a pair is dropped once the posterior probability
that it is similar enough falls below a chosen miss probability.  Survivors
are confirmed on their full shingle sets.  Connected components of the
confirmed links are the groups of near-duplicates.

Within a band's bucket, members are first compared with the bucket's smallest
document only.  Further comparisons are made only between members that are not
yet connected: inside a family of alike documents in blocks of bounded size,
elsewhere pair by pair.  So a large group of copies never makes a row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from hirelens.llm.components import components
from hirelens.llm.listed import listed
from hirelens.llm.text_arrays import LOWER, TextBlock, append_columns, mix, shingle_hashes
from hirelens.session import cut_lineage


BLOCK = 300
FEW = 16


@dataclass(frozen=True)
class Similarity:
    """What counts as near-duplicate, and how candidates are found.

    With 32 bands of 6 rows, a pair at 80 % overlap shares no band once in
    16,000 times, and one at 85 % once in 3 million.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    rows: int = 6
    batch: int = 32
    miss_probability: float = 1e-5

    @property
    def hashes(self) -> int:
        return self.bands * self.rows


def shingle_sets(block: TextBlock, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct ``n``-word shingles of each text, and the text of each, in text order.

    A-Z count as lower case.  A text with fewer words has its whole word sequence as its only shingle.
    """
    words = block.words
    hashes = block.hashes(words, LOWER[block.data])
    found, first = shingle_hashes(hashes, words.text, n)
    text = words.text[first]
    counts = words.per_text(len(block))
    for k in range(1, n):
        short = counts[words.text] == k
        if short.any():
            few, at = shingle_hashes(hashes[short], words.text[short], k)
            found, text = np.concatenate([found, few]), np.concatenate([text, words.text[short][at]])
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], text[new]


@lru_cache(maxsize=4)
def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(5)
    return (rng.integers(0, 1 << 31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1),
            rng.integers(0, 1 << 32, n, dtype=np.uint32))


def _sketch(block: TextBlock, how: Similarity) -> list:
    """Set size, set hash, band keys and signature (16 bits a hash) of each text; texts without words have none."""
    shingles, text = shingle_sets(block, how.shingle_words)
    sizes = np.bincount(text, minlength=len(block))
    filled = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[filled]
    set_hash = np.zeros(len(block), dtype=np.uint64)
    signature = np.zeros((len(filled), how.hashes), dtype=np.uint32)
    if len(filled):
        set_hash[filled] = np.add.reduceat(mix(shingles), starts)
        low = (shingles >> np.uint64(32)).astype(np.uint32)
        for k, (a, b) in enumerate(zip(*_permutations(how.hashes), strict=True)):
            signature[:, k] = np.minimum.reduceat(low * a + b, starts)
    keys = np.zeros((len(filled), how.bands), dtype=np.uint64)
    for r in range(how.rows):
        keys = mix(keys * np.uint64(31) + signature[:, r:: how.rows][:, : how.bands] + np.uint64(1))
    keys = mix(keys + np.arange(how.bands, dtype=np.uint64)).view(np.int64)
    bands, signatures = [None] * len(block), [None] * len(block)
    for i, k, s in zip(filled.tolist(), keys, signature.astype(np.uint16), strict=True):
        bands[i], signatures[i] = k, s.tobytes()
    return [sizes, set_hash.view(np.int64), bands, signatures]


def least_matches(how: Similarity) -> list[tuple[int, int]]:
    """For each number of compared hashes, the fewest matches with which a pair stays.

    With a uniform prior, the similarity after m matches in n has density
    proportional to s^m (1 - s)^(n - m).
    """
    s = (np.arange(4000) + 0.5) / 4000
    enough = s >= how.percent / 100
    out = []
    for n in range(how.batch, how.hashes + 1, how.batch):
        for m in range(n + 1):
            log_density = m * np.log(s) + (n - m) * np.log1p(-s)
            density = np.exp(log_density - log_density.max())
            if density[enough].sum() >= how.miss_probability * density.sum():
                break
        out.append((n, m))
    return out


def _chance(x: np.ndarray, y: np.ndarray, bounds: list[tuple[int, int]]) -> np.ndarray:
    """Positions of the signature pairs that stay possible through every batch of hashes."""
    left, matches, done = np.arange(len(x)), np.zeros(len(x), dtype=int), 0
    for n, least in bounds:
        matches = matches + (x[left, done:n] == y[left, done:n]).sum(axis=1)
        left, matches, done = left[matches >= least], matches[matches >= least], n
    return left


def _overlap_enough(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * both >= percent * (len(x) + len(y) - both)


def _similar_signatures(pairs: DataFrame, how: Similarity) -> DataFrame:
    """Candidate pairs whose signatures leave them a chance; compared in batches of hashes."""
    bounds = least_matches(how)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (np.frombuffer(b"".join(batch.column(i).to_pylist()), dtype=np.uint16).reshape(-1, how.hashes)
                    for i in (2, 3))
            left = _chance(x, y, bounds)
            yield pa.RecordBatch.from_arrays([batch.column(i).take(pa.array(left)) for i in (0, 1)], names=["a", "b"])

    return pairs.select("a", "b", "sign_a", "sign_b").mapInArrow(run, "a long, b long")


def _full_sets(docs: DataFrame, ids: DataFrame, how: Similarity) -> DataFrame:
    """(id, members): the sorted shingles of the documents in ``ids``, made again from their texts."""

    def sets(block: TextBlock) -> list:
        found, text = shingle_sets(block, how.shingle_words)
        cuts = np.searchsorted(text, np.arange(len(block) + 1))
        return [[found[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]]

    made = append_columns(listed(docs, ids), "text", [StructField("members", BinaryType())], sets, ["id"])
    return cut_lineage(made, "shingle-sets")


def _confirmed(pairs: DataFrame, docs: DataFrame, how: Similarity) -> DataFrame:
    """Pairs whose full shingle sets overlap enough."""
    full = _full_sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")), how)
    joined = pairs.join(full.select(F.col("id").alias("a"), F.col("members").alias("set_a")), "a").join(
        full.select(F.col("id").alias("b"), F.col("members").alias("set_b")), "b").select("a", "b", "set_a", "set_b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [[np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in batch.column(c)] for c in (2, 3)]
            kept = [i for i, (x, y) in enumerate(zip(*sets, strict=True)) if _overlap_enough(x, y, how.percent)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(kept, type=pa.int64())) for c in (0, 1)], names=["a", "b"])

    return joined.mapInArrow(run, "a long, b long")


def _likely(candidates: DataFrame, sketches: DataFrame, how: Similarity) -> DataFrame:
    signed = candidates.join(sketches.select(F.col("id").alias("a"), F.col("signature").alias("sign_a")), "a").join(
        sketches.select(F.col("id").alias("b"), F.col("signature").alias("sign_b")), "b")
    return cut_lineage(_similar_signatures(signed, how), "likely-pairs")


def _compare_in_blocks(rows: DataFrame, how: Similarity) -> DataFrame:
    """Alike pairs (a, b) of one ``team`` but different ``part``; ``rows`` has (team, id, part, signature, members).

    A team is dealt into blocks of about ``BLOCK`` documents, and every two
    blocks meet in one task, which returns only the pairs it finds: by full
    shingle sets, or by signatures alone where ``members`` is null.
    """
    counts = rows.groupBy("team").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = rows.join(counts, "team").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
    meetings = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "team", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "part",
        "signature", "members")
    bounds = least_matches(how)

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        ids, part, block = (frame[c].to_numpy() for c in ("id", "part", "block"))
        signs = np.frombuffer(b"".join(frame["signature"]), dtype=np.uint16).reshape(len(frame), -1)
        sets = [None if x is None else np.frombuffer(x, dtype=np.uint64) for x in frame["members"]]
        within = frame["low"].iloc[0] == frame["high"].iloc[0]
        found = []
        for i in range(len(frame) - 1):
            j = np.arange(i + 1, len(frame))
            j = j[(part[j] != part[i]) & (within | (block[j] != block[i]))]
            j = j[_chance(np.broadcast_to(signs[i], (len(j), signs.shape[1])), signs[j], bounds)]
            found += [(ids[i], ids[k]) for k in j if sets[i] is None or _overlap_enough(sets[i], sets[k], how.percent)]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return meetings.groupBy("team", "low", "high").applyInPandas(run, "a long, b long")


def near_duplicates(docs: DataFrame, how: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept): the group of near-duplicates of every row of ``docs``.

    ``component_id`` is the smallest id that the document is linked with,
    directly or through others; ``kept`` marks the document that has it.  A
    document without words, or without similar ones, is its own group.  A row
    without id is linked with nothing and kept.  Rows that share an id count
    as one document.
    """
    source = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    fields = [StructField("n_shingles", LongType()), StructField("set_hash", LongType()),
              StructField("bands", ArrayType(LongType())), StructField("signature", BinaryType())]
    sketched = cut_lineage(append_columns(source, "text", fields, lambda b: _sketch(b, how), ["id"]), "sketches")

    full = sketched.where(F.col("id").isNotNull() & (F.col("n_shingles") > 0))
    classes = cut_lineage(full.groupBy("set_hash", "n_shingles").agg(
        F.min("id").alias("first"), F.count("*").alias("n")), "classes")
    # A class with one member needs no entry: its member stands for itself.
    copies = full.join(classes.where(F.col("n") > 1).select("set_hash", "n_shingles", "first"), ["set_hash", "n_shingles"])
    same = cut_lineage(copies.where(F.col("id") != F.col("first")).select(F.col("id").alias("a"), F.col("first").alias("b")), "copies")
    leaders = listed(full, same.select(F.col("a").alias("id")), "left_anti")

    buckets = leaders.select("id", F.explode("bands").alias("band"))
    hubs = buckets.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last"), F.count("*").alias("size"))
    members = cut_lineage(buckets.join(hubs.where("hub < last").select("band", "hub", "size"), "band"), "buckets")
    sketches = cut_lineage(listed(leaders.select("id", "signature"), members.select("id")), "signatures")
    near = members.where("hub < id").select(F.col("hub").alias("a"), F.col("id").alias("b")).distinct()
    likely = _likely(near, sketches, how)
    links = cut_lineage(_confirmed(likely, source, how), "confirmed-pairs")

    # A family is what likely pairs connect; it is open while confirmed links leave it in parts.
    families = components(likely).withColumnRenamed("component", "family")
    groups = components(links)
    parts = families.join(groups, "node", "left").select(
        "family", F.col("node").alias("id"), F.coalesce("component", "node").alias("component"))
    parts = cut_lineage(parts, "families")
    is_open = parts.groupBy("family").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    inside = parts.join(is_open.select("family"), "family", "left_semi").select(
        F.col("family").alias("team"), "id", F.col("component").alias("part"))
    inside = inside.join(sketches, "id").join(_full_sets(source, inside.select("id"), how), "id")
    inside = cut_lineage(_compare_in_blocks(inside, how), "family-links")

    # Documents of different families that share a bucket: few meet pair by pair, many in blocks.
    placed = members.join(parts, "id", "left").select("band", "size", "id", F.coalesce("family", "id").alias("family"))
    split = placed.groupBy("band").agg(F.min("family").alias("x"), F.max("family").alias("y")).where("x < y")
    placed = cut_lineage(placed.join(split.select("band"), "band", "left_semi"), "split-buckets")
    few = placed.where(F.col("size") <= FEW)
    a, b = (few.select("band", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "family")]) for s in "ab")
    across = a.join(b, "band").where("id_a < id_b and family_a != family_b").select(
        F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    crowd = placed.where(F.col("size") > FEW).select(F.col("band").alias("team"), "id", F.col("family").alias("part"))
    crowd = crowd.join(sketches, "id").withColumn("members", F.lit(None).cast("binary"))
    likely = _likely(across, sketches, how).union(_compare_in_blocks(crowd, how)).distinct()
    between = _confirmed(cut_lineage(likely, "likely-pairs"), source, how)

    groups = components(links.union(inside).union(between).union(same))
    return sketched.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))


def keep_one_each(docs: DataFrame, how: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document of each group; rows that repeat an id count once, rows without id all stay."""
    groups = near_duplicates(docs, how)
    own_key = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    left = listed(docs, groups.where(~F.col("kept")).select("doc_id"), "left_anti").withColumn("__row", own_key)
    return left.dropDuplicates(["doc_id", "__row"]).drop("__row")
