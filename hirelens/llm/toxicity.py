"""Toxic passages: maximum-scoring segments over word log-odds.

A word's score is its log-odds of standing in a toxic text, under a Dirichlet
prior centred on the words that begin alike, so unseen forms of a known stem
still count.  One linear scan finds every maximal segment of a text.  Segment
scores are compared with what texts of that length reach by chance (the
extreme-value law of Karlin and Altschul), and the excess becomes a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from hirelens.llm.text_arrays import (
    IS_LETTER_OR_DIGIT, STARTS_CHARACTER, Spans, TextBlock, append_columns, text_blocks,
)
from hirelens.llm.training import labelled_texts
from hirelens.session import cut_lineage

MAX_TRAINING_ROWS = 10_000
STEM_BYTES = 4
EULER = 0.5772156649


def _terms(block: TextBlock) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Runs of letters and digits in lower case: their spans, hashes and first bytes."""
    low = block.lowered
    spans = block.spans(IS_LETTER_OR_DIGIT[low])
    stems = np.zeros(len(spans), dtype=np.int64)
    for k in range(STEM_BYTES):
        inside = spans.start + k < spans.end
        stems[inside] |= low[spans.start[inside] + k].astype(np.int64) << (8 * k)
    return spans, block.hashes(spans, low).view(np.int64), stems


def _lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: np.ndarray) -> np.ndarray:
    if not len(keys):
        return default
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def maximal_segments(before: np.ndarray, after: np.ndarray) -> list[tuple[int, int, float]]:
    """Every maximal scoring segment, as (first, last, score), in linear time.

    The arguments are the running totals before and after each positive item;
    what lies between two of them only lowers the total.
    """
    found: list[tuple[int, int, float, float, int]] = []
    for i, (low, high) in enumerate(zip(before.tolist(), after.tolist(), strict=True)):
        first = i
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = found[j][4]
            if j < 0 or found[j][3] >= high:
                found.append((first, i, low, high, j))
                break
            first, low = found[j][0], found[j][2]
            del found[j:]
    return [(first, last, high - low) for first, last, low, high, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Word and stem scores, the chance law of segment scores, and a logistic link."""

    words: np.ndarray
    word_scores: np.ndarray
    stems: np.ndarray
    stem_scores: np.ndarray
    drift: float
    rate: float = 1.0
    log_constant: float = 0.0
    intercept: float = 0.0
    slope: float = 1.0

    def segments(self, block: TextBlock) -> tuple[np.ndarray, list[list[tuple[int, int, float]]]]:
        """Number of words of each text, and its maximal segments as (first byte, end byte, score)."""
        spans, words, stems = _terms(block)
        scores = _lookup(self.words, self.word_scores, words, _lookup(
            self.stems, self.stem_scores, stems, np.zeros(len(spans)))) - self.drift
        positive = np.flatnonzero(scores > 0)
        total = np.concatenate([[0.0], np.cumsum(scores)])
        cuts = np.searchsorted(spans.text[positive], np.arange(len(block) + 1))
        out = []
        for i in range(len(block)):
            own = positive[cuts[i]: cuts[i + 1]]
            out.append([(int(spans.start[own[a]]), int(spans.end[own[b]]), s)
                        for a, b, s in maximal_segments(total[own], total[own + 1])] if len(own) else [])
        return spans.per_text(len(block)), out

    def excess(self, scores: np.ndarray, n_words: int) -> np.ndarray:
        """By how much segment scores exceed (in nats) the best that chance gives in ``n_words`` words."""
        return self.rate * scores - self.log_constant - np.log(max(n_words, 1))

    def evidence(self, scores: np.ndarray, n_words: int) -> float:
        """Sum over the significant segments; without any, how far the best one falls short."""
        excess = self.excess(scores, n_words) if len(scores) else np.full(1, -np.inf)
        significant = excess[excess > 0]
        return float(min(significant.sum(), 50.0) if len(significant) else max(excess.max(), -20.0))

    def probability(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * evidence, -30, 30)))


def _count_terms(texts: DataFrame) -> DataFrame:
    """(word, stem, toxic, clean): numbers of labelled texts that hold each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, at = batch.column(1).to_numpy(zero_copy_only=False), 0
            for block in text_blocks(batch.column(0), 1 << 20):
                spans, words, stems = _terms(block)
                order = np.lexsort((spans.text, words))
                word, text = words[order], spans.text[order]
                new = np.ones(len(word), dtype=bool)
                new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
                toxic = labels[at + text[new]] > 0
                at += len(block)
                keys, first, group = np.unique(word[new], return_index=True, return_inverse=True)
                n_toxic = np.bincount(group, weights=toxic, minlength=len(keys)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(stems[order][new][first]), pa.array(n_toxic),
                     pa.array(np.bincount(group, minlength=len(keys)) - n_toxic)],
                    names=["word", "stem", "toxic", "clean"])

    return texts.mapInArrow(run, "word long, stem long, toxic long, clean long")


def _fit_link(evidence: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one variable by Newton steps, lightly penalised."""
    x, beta = np.column_stack([np.ones(len(evidence)), evidence]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), x.T @ (toxic - p) - 0.01 * beta)
        beta = beta + np.clip(step, -2, 2)
    return float(beta[0]), float(beta[1])


def fit(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS,
    stem_prior: float = 5.0, word_prior: float = 5.0, drift: float = 1.5,
) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, and 1 for a toxic document, else 0).

    At most ``max_rows`` labelled documents are used, equal texts once.  All
    their words count; the model lists those whose score differs from their
    stem's.  Without toxic examples every text scores near 0.
    """
    texts = labelled_texts(docs, labels, label, max_rows=max_rows).groupBy("text").agg(F.max("label").alias("label"))
    texts = cut_lineage(texts, "toxicity-training")
    words = cut_lineage(_count_terms(texts).groupBy("word", "stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "toxicity-terms")
    totals = words.agg(F.sum("toxic"), F.sum("clean")).first()
    toxic_total, clean_total = totals[0] or 0, totals[1] or 0
    share = F.lit((toxic_total + 0.5) / (toxic_total + clean_total + 1.0))
    odds = lambda p: F.log(p / (1 - p))
    stems = words.groupBy("stem").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).select(
        "stem", ((F.col("t") + share * stem_prior) / (F.col("t") + F.col("c") + stem_prior)).alias("stem_share"))
    scored = words.join(stems, "stem").select(
        "word", (odds(F.col("stem_share")) - odds(share)).alias("prior"),
        (odds((F.col("toxic") + F.col("stem_share") * word_prior) / (F.col("toxic") + F.col("clean") + word_prior))
         - odds(share)).alias("score"))
    # Both lists are bounded by the words of max_rows documents.
    words_kept = scored.where(F.abs(F.col("score") - F.col("prior")) > 0.25).select("word", "score").toPandas()
    stems_kept = stems.select("stem", (odds(F.col("stem_share")) - odds(share)).alias("score")).where(
        F.abs("score") > 0.05).toPandas()
    words_kept, stems_kept = words_kept.sort_values("word"), stems_kept.sort_values("stem")
    plain = ToxicityModel(words_kept["word"].to_numpy(), words_kept["score"].to_numpy(dtype=float),
                          stems_kept["stem"].to_numpy(), stems_kept["score"].to_numpy(dtype=float), drift)

    def kernel(block: TextBlock) -> list:
        n_words, segments = plain.segments(block)
        return [n_words, [[s for _, _, s in x] for x in segments]]

    fields = [StructField("n_words", LongType()), StructField("segments", ArrayType(DoubleType()))]
    sample = append_columns(texts, "text", fields, kernel, keep=["label"]).toPandas()  # max_rows rows at most
    return _calibrated(plain, sample["n_words"].to_numpy(), sample["segments"].tolist(), sample["label"].to_numpy())


def _calibrated(model: ToxicityModel, n_words: np.ndarray, segments: list, labels: np.ndarray) -> ToxicityModel:
    """Fit the chance law to the best segments of clean texts, then the link to all."""
    toxic = labels > 0
    if not toxic.any():
        return ToxicityModel(**{**model.__dict__, "intercept": -10.0, "slope": 0.0})
    best = np.array([max(x) if len(x) else 0.0 for x in segments])
    clean, size = best[~toxic], np.log(np.maximum(n_words[~toxic], 1))
    rate = 1.0
    if len(clean) > 1:
        for _ in range(10):
            spread = np.std(clean - size / rate)
            rate = float(np.clip(np.pi / np.sqrt(6) / max(spread, 1e-6), 0.2, 2.0))
    level = rate * np.mean(clean - size / rate) - EULER if len(clean) else 0.0
    law = ToxicityModel(**{**model.__dict__, "rate": rate, "log_constant": float(max(level, -5.0))})
    evidence = np.array([law.evidence(np.asarray(x, dtype=float), n) for x, n in zip(segments, n_words, strict=True)])
    intercept, slope = _fit_link(evidence, toxic.astype(float))
    return ToxicityModel(**{**law.__dict__, "intercept": intercept, "slope": slope})


PASSAGES = ArrayType(StructType([
    StructField("start", LongType()), StructField("length", LongType()), StructField("excess", DoubleType())]))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability of toxicity, and ``toxic_passages``.

    Passages are the segments beyond chance: first character, length in
    characters, and excess over chance.  A null text is scored like an empty
    one and has none.  ``keep`` names the input columns to return.
    """

    def kernel(block: TextBlock) -> list:
        n_words, segments = model.segments(block)
        evidence, passages = np.zeros(len(block)), []
        for i, own in enumerate(segments):
            scores = np.array([s for _, _, s in own])
            evidence[i] = model.evidence(scores, int(n_words[i]))
            kept = []
            for (start, end, _), excess in zip(own, model.excess(scores, int(n_words[i])), strict=True):
                if excess > 0:
                    lead = np.count_nonzero(STARTS_CHARACTER[block.data[block.offsets[i]: start]])
                    kept.append((lead, np.count_nonzero(STARTS_CHARACTER[block.data[start:end]]), excess))
            passages.append([{"start": a, "length": b, "excess": float(c)} for a, b, c in kept])
        return [model.probability(evidence), passages]

    return append_columns(docs, text, [StructField("score", DoubleType()), StructField("toxic_passages", PASSAGES)],
                          kernel, keep)
