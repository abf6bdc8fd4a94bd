"""Word sequences that belong together: frequent phrases of each language, scored by how much they exceed chance.

Phrases are counted one length after another, each length in one pass over the
texts.  A phrase can only be frequent if its first and its last words are, so a
pass counts only phrases whose two parts of one word less were frequent.  A task
counts a shard of texts in memory, and the shards' counts are added up by phrase.
What is shuffled therefore grows with the texts, never with phrases times shards.

Frequent phrases reach the next pass as a filter of fixed size.  A phrase that it
lets through by mistake is counted for nothing; it can't lose one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.text_arrays import LOWER, Spans, TextBlock, mix, quoted, text_blocks
from hirelens.session import cut_lineage

SUPPORT = 100
LONGEST = 5
SHARD_BYTES = 16 << 20
FILTER_BITS = 1 << 26
WORDS_A_PARTITION = 2_500_000

_CODES = np.arange(256)
IS_BREAK = np.isin(_CODES, [*b".,;:!?", 10, 11, 12, 13])
IS_GAP = IS_BREAK | np.isin(_CODES, [9, 32])
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Shard:
    """Some texts as one row of letters, a number for each pair of language and word."""

    def __init__(self):
        self.langs: dict[str, int] = {}
        self.words: list[pa.Array] = []
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, block: TextBlock, langs: list[str]) -> None:
        codes = np.array([self.langs.setdefault(x, len(self.langs)) for x in langs])
        self.size += len(block.data)
        inside = ~IS_GAP[block.data]
        spans = block.spans(inside)
        if not len(spans):
            return
        piece = np.searchsorted(np.flatnonzero(IS_BREAK[block.data]), spans.start) + spans.text
        edges = np.append(0, np.cumsum(spans.end - spans.start)).astype(np.int64)
        self.words.append(pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), len(spans), [None, pa.py_buffer(edges), pa.py_buffer(LOWER[block.data[inside]])]))
        self.parts.append((codes[spans.text].astype(np.int32), np.append(piece[1:] == piece[:-1], False)))

    def close(self) -> None:
        """Number the words; no text can be added afterwards."""
        found = pa.concat_arrays(self.words or [pa.array([], pa.large_binary())])
        self.words = []
        found = found.dictionary_encode()
        self.words = found.dictionary
        lang, self.linked = (np.concatenate(x) for x in zip(*self.parts)) if self.parts else (np.zeros(0, int), np.zeros(0, bool))
        self.parts = []
        pairs, self.letters = np.unique(found.indices.to_numpy().astype(np.int64) * max(len(self.langs), 1) + lang, return_inverse=True)
        self.letters = self.letters.astype(np.int32)
        self.word_of, self.lang_of = np.divmod(pairs, max(len(self.langs), 1))
        names = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in self.langs], dtype=np.uint64)
        if len(pairs):
            _, offsets, data = self.words.buffers()
            offsets = np.frombuffer(offsets, dtype=np.int64)[: len(self.words) + 1]
            spelled = TextBlock(np.frombuffer(data, dtype=np.uint8), offsets)
            hashes = spelled.hashes(Spans(offsets[:-1], offsets[1:], np.arange(len(self.words))))
            self.hashes = mix(hashes[self.word_of] + names[self.lang_of])

    def phrases(self, longest: int, keep: Callable[..., np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(words, first place, hash, count) of all phrases of one to ``longest`` words, one length after another.

        ``keep`` gets the length, hashes, counts and languages, and says which phrases
        stay.  A longer phrase counts only where both phrases of one word less stayed.
        """
        if not len(self.letters):
            return
        counts = np.bincount(self.letters)
        first = np.empty(len(counts), dtype=np.int64)
        first[self.letters] = np.arange(len(self.letters))
        at, group, hashes = np.arange(len(self.letters)), self.letters, self.hashes
        for n_words in range(1, longest + 1):
            kept = keep(n_words, hashes, counts, self.lang_of[self.letters[first]])
            renumbered = np.where(kept, np.cumsum(kept) - 1, -1).astype(np.int32)
            number = np.full(len(self.letters) + 1, -1, dtype=np.int32)
            number[at] = renumbered[group]
            first, hashes, counts = first[kept], hashes[kept], counts[kept]
            yield n_words, first, hashes, counts
            at = np.flatnonzero((number[:-1] >= 0) & (number[1:] >= 0) & self.linked)
            if not len(at) or n_words == longest:
                return
            keys = number[at] * np.int64(len(first)) + number[at + 1]
            groups, group, counts = np.unique(keys, return_inverse=True, return_counts=True)
            del keys, groups
            group = group.astype(np.int32)
            first = np.empty(len(counts), dtype=np.int64)
            first[group] = at
            hashes = mix(hashes[number[first]] * _MULTIPLIER + self.hashes[self.letters[first + n_words]])

    def spell(self, first: np.ndarray, n_words: int) -> pa.Array:
        """The phrases of ``n_words`` words that begin at ``first``, joined by spaces."""
        parts = [self.words.take(pa.array(self.word_of[self.letters[first + k]])) for k in range(n_words)]
        return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())).cast(pa.binary()).cast(pa.string())


def shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[Shard]:
    """Cut batches of (lang, text) into shards of about ``shard_bytes``, whole texts each."""
    shard = Shard()
    for batch in batches:
        langs, at = batch.column(0).to_pylist(), 0
        for block in text_blocks(batch.column(1), min(shard_bytes, 1 << 20)):
            shard.add(block, langs[at: at + len(block)])
            at += len(block)
            if shard.size >= shard_bytes:
                shard.close()
                yield shard
                shard = Shard()
    shard.close()
    yield shard


def _passes(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(64 * len(bits))
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) > 0


def _filter(phrases: DataFrame, n_words: int, shard_bytes: int, n_bits: int) -> np.ndarray:
    """``n_bits`` bits, a power of two, set at the remainders of the hashes of ``phrases`` (lang, phrase) of ``n_words`` words."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches, shard_bytes):
            for n, _, hashes, _ in shard.phrases(n_words, lambda n, hashes, *_: np.ones(len(hashes), dtype=bool)):
                if n == n_words:
                    yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64))], names=["hash"])

    place = F.col("hash").bitwiseAND(n_bits - 1)
    words = phrases.select("lang", "phrase").mapInArrow(hashed, "hash long").groupBy(F.shiftright(place, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(n_bits // 64, dtype=np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits.view(np.uint64)


def _shard_counts(texts: DataFrame, n_words: int, known: np.ndarray, shard_bytes: int) -> DataFrame:
    """(lang, phrase, n): each shard's phrases of ``n_words`` words whose shorter parts all pass the filter ``known``.

    With phrases of one word comes a row without phrase for each language, the number of its words.
    """
    known = texts.sparkSession.sparkContext.broadcast(known)

    def keep(n: int, hashes: np.ndarray, *_) -> np.ndarray:
        return np.ones(len(hashes), dtype=bool) if n == n_words else _passes(hashes, known.value)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "n"]
        for shard in shards(batches, shard_bytes):
            langs = pa.array(list(shard.langs), pa.string())
            if n_words == 1 and len(langs):
                words = np.bincount(shard.lang_of[shard.letters], minlength=len(langs)) if len(shard.letters) else np.zeros(len(langs), dtype=np.int64)
                yield pa.RecordBatch.from_arrays([langs, pa.nulls(len(langs), pa.string()), pa.array(words)], names=names)
            for n, first, _, counts in shard.phrases(n_words, keep):
                for at in range(0, len(first) if n == n_words else 0, 1 << 16):
                    part = first[at: at + (1 << 16)]
                    yield pa.RecordBatch.from_arrays(
                        [langs.take(pa.array(shard.lang_of[shard.letters[part]])), shard.spell(part, n), pa.array(counts[at: at + (1 << 16)])],
                        names=names)

    return texts.mapInArrow(count, "lang string, phrase string, n long")


def count_phrases(
    docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, text: str = "text", lang: str = "lang",
    shard_bytes: int = SHARD_BYTES, filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """(lang, phrase, n_words, n): exact numbers of occurrences of all phrases that have at least ``support`` in their language.

    A-Z count as lower case.  Texts are cut into pieces at ``.,;:!?`` and line
    breaks, pieces into words at spaces and tabs; a phrase lies within a piece, and
    its occurrences may overlap.  A null language is ``und``; a null text has no
    words.  Repeated rows count each.  The row with a null phrase has the number of
    words in the language.  Languages are taken to be few: tasks get a row for each.
    """
    texts = docs.select(F.coalesce(quoted(lang).cast("string"), F.lit("und")).alias("lang"), quoted(text).cast("string").alias("text"))
    known, partitions, found = np.zeros(filter_bits // 64, dtype=np.uint64), 1, []
    for n_words in range(1, longest + 1):
        counts = _shard_counts(texts, n_words, known, shard_bytes)
        if n_words > 1:  # Shards have few phrases in common: adding up before the shuffle would take memory and save little.
            counts = counts.repartition(partitions, "lang", "phrase")
        frequent = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= support) | F.col("phrase").isNull())
        frequent = cut_lineage(frequent, "phrase-counts")
        found.append(frequent.select("lang", "phrase", F.when(F.col("phrase").isNull(), 0).otherwise(n_words).alias("n_words"), "n"))
        if n_words == 1:
            words = frequent.where("phrase is null").agg(F.sum("n")).first()[0] or 0
            partitions = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), words // WORDS_A_PARTITION)
        if n_words < longest:
            known = known | _filter(frequent.where("phrase is not null"), n_words, shard_bytes, filter_bits)
    return reduce(DataFrame.unionByName, found)


def collocations(
    docs: DataFrame, support: int = SUPPORT, longest: int = LONGEST, contained_percent: int = 100, top: int | None = None,
    text: str = "text", lang: str = "lang", shard_bytes: int = SHARD_BYTES, filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """(lang, phrase, a, l, r, n, score): frequent phrases of two words or more, as ``count_phrases`` counts them.

    Cut in two, a phrase with ``a`` occurrences whose parts have ``l`` and ``r``
    scores ``floor(1000 a n / (l r))``, ``n`` being the words of its language: a
    thousand times what chance would give.  The cut with the least score counts, the
    first of equals.  Phrases inside a longer one with at least
    ``contained_percent`` % of their occurrences are left out.  ``top`` keeps each
    language's first phrases by score, occurrences and spelling, with their
    ``rank``; ranks are only given then.
    """
    counts = count_phrases(docs, support, longest, text, lang, shard_bytes, filter_bits)
    n_by_lang = counts.where("phrase is null").select("lang", F.col("n"))
    known = counts.where("phrase is not null").select("lang", "phrase", "n_words", F.col("n").alias("a"))
    phrases = known.where("n_words > 1").withColumn("w", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")

    # A phrase inside any longer one is also inside one of a single word more, which occurs no less often.
    inner = phrases.where("n_words > 2").select(
        "lang", F.explode(F.array(part(F.lit(1), F.col("n_words") - 1), part(F.lit(2), F.col("n_words") - 1))).alias("phrase"), "a")
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = phrases.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("a"))).drop("longer")

    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, F.col("n_words") - F.col("k")).alias("tail"))
    heads = known.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l"))
    tails = known.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r"))
    # One row per language is broadcast.  Products take up to 38 digits.
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(18, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).join(F.broadcast(n_by_lang), "lang").withColumn("score", score)
    least = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    found = least.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    if top is None:
        return found
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
