"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads text in stretches of ``STRETCH`` bytes, labels every
position, and a document's probabilities are the mean over its positions.  It
is trained here by backpropagation through time.  Arrays hold units in rows and
stretches in columns, so each step is one small matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StringType, StructField

from hirelens.llm.text_arrays import TextBlock, append_columns
from hirelens.llm.training import labelled_texts

STRETCH = 64
HIDDEN = 8
MAX_TRAINING_ROWS = 3000
STRETCHES_PER_TEXT = 16
UNKNOWN = "und"
_COLUMNS = 4096


def _squash(x: np.ndarray) -> np.ndarray:
    """A cheap sigmoid between -1 and 1, and its slope is (1 - |y|) squared."""
    return x / (1 + np.abs(x))


@dataclass
class Direction:
    """Weights of a gated recurrent layer: for each byte, and for the state.  Rows: update gate, reset gate, candidate."""

    by_byte: np.ndarray
    by_state: np.ndarray

    @staticmethod
    def draw(rng: np.random.Generator, hidden: int) -> Direction:
        return Direction(rng.normal(0, 0.3, (3 * hidden, 256)).astype(np.float32),
                         rng.normal(0, 0.3, (3 * hidden, hidden)).astype(np.float32))

    def run(self, codes: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each position of ``codes`` (positions, stretches); ``trace`` collects what training needs."""
        k = self.by_state.shape[1]
        state = np.zeros((k, codes.shape[1]), dtype=np.float32)
        states = np.empty((len(codes), k, codes.shape[1]), dtype=np.float32)
        for t, row in enumerate(codes):
            given, own = self.by_byte.take(row, axis=1), self.by_state @ state
            gates = _squash(given[: 2 * k] + own[: 2 * k])
            gates *= 0.5
            gates += 0.5
            update, reset, recalled = gates[:k], gates[k:], own[2 * k:]
            new = _squash(given[2 * k:] + reset * recalled)
            if trace is not None:
                trace.append((state, update, reset, recalled, new))
            state = new + update * (state - new)
            states[t] = state
        return states

    def gradients(self, codes: np.ndarray, trace: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of both weight tables, from those of the states."""
        k, carried = self.by_state.shape[1], 0.0
        d_given = np.empty((len(codes), 3 * k, codes.shape[1]), dtype=np.float32)
        d_by_state = np.zeros_like(self.by_state)
        gate_slope = lambda g: 0.5 * (1 - np.abs(2 * g - 1)) ** 2
        for t in range(len(codes) - 1, -1, -1):
            state, update, reset, recalled, new = trace[t]
            d = d_states[t] + carried
            d_new = d * (1 - update) * (1 - np.abs(new)) ** 2
            d_update = d * (state - new) * gate_slope(update)
            d_reset = d_new * recalled * gate_slope(reset)
            d_given[t] = np.concatenate([d_update, d_reset, d_new])
            d_own = np.concatenate([d_update, d_reset, d_new * reset])
            d_by_state += d_own @ state.T
            carried = d * update + self.by_state.T @ d_own
        flat = d_given.transpose(1, 0, 2).reshape(3 * k, -1)
        by_byte = np.stack([np.bincount(codes.ravel(), weights=row, minlength=256) for row in flat])
        return by_byte.astype(np.float32), d_by_state


@dataclass
class LanguageModel:
    languages: list[str]
    ahead: Direction
    back: Direction
    output: np.ndarray
    bias: np.ndarray

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.ahead.by_byte, self.ahead.by_state, self.back.by_byte, self.back.by_state, self.output, self.bias]

    def _labels(self, both: np.ndarray) -> np.ndarray:
        """Language probabilities (positions, languages, stretches) from the states of both directions."""
        scores = self.output @ both + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def label(self, codes: np.ndarray) -> np.ndarray:
        return self._labels(np.concatenate([self.ahead.run(codes), self.back.run(codes[::-1])[::-1]], axis=1))

    def loss_and_gradients(self, codes: np.ndarray, truth: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all positions, and its gradient for each of ``weights``."""
        traces: tuple[list, list] = ([], [])
        both = np.concatenate([self.ahead.run(codes, traces[0]), self.back.run(codes[::-1], traces[1])[::-1]], axis=1)
        p = self._labels(both)
        columns = np.arange(codes.shape[1])
        loss = -float(np.log(np.maximum(p[:, truth, columns], 1e-9)).mean())
        p[:, truth, columns] -= 1
        p /= codes.size
        d_both = self.output.T @ p
        k = self.ahead.by_state.shape[1]
        return loss, [
            *self.ahead.gradients(codes, traces[0], d_both[:, :k]),
            *self.back.gradients(codes[::-1], traces[1], d_both[::-1, k:]),
            np.einsum("tlb,tkb->lk", p, both), p.sum(axis=(0, 2))[:, None],
        ]

    def probabilities(self, block: TextBlock) -> np.ndarray:
        """(texts, languages): mean probabilities over all bytes of each text; 0 for an empty one."""
        sizes = np.diff(block.offsets)
        pieces = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(block)), pieces)
        begin = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * STRETCH
        length = np.minimum(sizes[text] - begin, STRETCH)
        begin += block.offsets[:-1][text]
        total = np.zeros((len(block), len(self.languages)))
        for at in range(0, len(text), _COLUMNS):
            own = slice(at, at + _COLUMNS)
            place = np.arange(STRETCH)[:, None] + begin[own]
            inside = np.arange(STRETCH)[:, None] < length[own]
            codes = np.where(inside, block.data[np.minimum(place, len(block.data) - 1)], 32)
            sums = (self.label(codes) * inside[:, None, :]).sum(axis=0)
            for k in range(len(self.languages)):
                total[:, k] += np.bincount(text[own], weights=sums[k], minlength=len(block))
        return total / np.maximum(sizes, 1)[:, None]


def _stretches(block: TextBlock) -> list:
    """Stretches spread evenly over each text, for training; texts shorter than one are filled with spaces."""
    out = []
    for a, b in zip(block.offsets, block.offsets[1:]):
        starts = np.unique(np.linspace(a, max(a, b - STRETCH), STRETCHES_PER_TEXT).astype(int))
        out.append([block.data[s: min(s + STRETCH, b)].tobytes().ljust(STRETCH) for s in starts])
    return [out]


def train(codes: np.ndarray, truth: np.ndarray, languages: list[str], hidden: int = HIDDEN, steps: int = 500,
          batch: int = 256, rate: float = 0.02, seed: int = 3) -> LanguageModel:
    """Fit the network to stretches (positions, stretches) with Adam; each language is drawn equally often."""
    rng = np.random.default_rng(seed)
    n = len(languages)
    model = LanguageModel(languages, Direction.draw(rng, hidden), Direction.draw(rng, hidden),
                          rng.normal(0, 0.3, (n, 2 * hidden)).astype(np.float32), np.zeros((n, 1), dtype=np.float32))
    by_language = [np.flatnonzero(truth == k) for k in range(n)]
    first, second = [np.zeros_like(w) for w in model.weights], [np.zeros_like(w) for w in model.weights]
    for step in range(1, steps + 1):
        chosen = np.concatenate([rng.choice(x, -(-batch // n)) for x in by_language])
        _, gradients = model.loss_and_gradients(codes[:, chosen], truth[chosen])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(model.weights, gradients, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return model


def fit(docs: DataFrame, label: str = "lang", max_rows: int = MAX_TRAINING_ROWS, **options) -> LanguageModel | None:
    """Learn from the texts of at most ``max_rows`` documents that have a language; None if there are none."""
    texts = labelled_texts(docs, docs, label, max_rows=max_rows).where(F.col("text").rlike(r"\p{L}"))
    pieces = append_columns(texts, "text", [StructField("pieces", ArrayType(BinaryType()))], _stretches, ["label"])
    rows = pieces.select("label", F.explode("pieces").alias("piece")).toPandas()  # max_rows * STRETCHES_PER_TEXT at most
    if not len(rows):
        return None
    languages = sorted(rows["label"].unique())
    codes = np.frombuffer(b"".join(rows["piece"]), dtype=np.uint8).reshape(-1, STRETCH).T
    return train(codes, rows["label"].map({x: i for i, x in enumerate(languages)}).to_numpy(), languages, **options)


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest language, and ``score``, its probability.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if there is no model.
    """

    def kernel(block: TextBlock) -> list:
        if model is None:
            return [[UNKNOWN] * len(block), np.zeros(len(block))]
        p = model.probabilities(block)
        return [[model.languages[i] for i in p.argmax(axis=1)], np.clip(p.max(axis=1), 0.0, 1.0)]

    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = append_columns(docs.withColumn("__lettered", lettered), text,
                           [StructField("lang_pred", StringType()), StructField("score", DoubleType())], kernel,
                           None if keep is None else [*keep, "__lettered"])
    return found.withColumn("lang_pred", F.when(F.col("__lettered"), F.col("lang_pred")).otherwise(UNKNOWN)).withColumn(
        "score", F.when(F.col("__lettered"), F.col("score")).otherwise(0.0)).drop("__lettered")
