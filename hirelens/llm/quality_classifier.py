"""Learned quality score: a Gaussian-kernel ridge regression over document statistics.

Random Fourier features stand in for the kernel, so the fit is a linear
regression whose normal equations are sums over partitions.  Isotonic
regression on rows left out of the fit turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField

from hirelens.llm.measures import measure
from hirelens.llm.text_arrays import TextBlock, append_columns
from hirelens.llm.training import MAX_TRAINING_ROWS, labelled_texts
from hirelens.session import cut_lineage

FIT_PARTITIONS = 8
N_FOURIER = 192


def statistics(block: TextBlock) -> np.ndarray:
    """One row of ratios and logarithms for each text; an empty text gives zeros."""
    m = {k: v.astype(np.float64) for k, v in measure(block).items()}
    share = lambda part, whole: m[part] / np.maximum(m[whole], 1)
    return np.column_stack([
        np.log1p(m["n_words"]),
        np.log1p(m["n_lines"]),
        share("word_chars", "n_words"),
        share("n_symbols", "n_words"),
        share("n_punctuation", "n_words"),
        share("n_digits", "word_chars"),
        share("n_upper", "n_letters"),
        share("n_letters", "word_chars"),
        share("n_distinct_words", "n_words"),
        share("n_repeat_words", "n_words"),
        share("n_dup_lines", "n_lines"),
    ])


@dataclass(frozen=True)
class FourierRidge:
    """Random Fourier features of standardised statistics, and the weights fitted to them."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray | None = None

    @staticmethod
    def draw(mean: np.ndarray, scale: np.ndarray, n: int, width: float, seed: int) -> FourierRidge:
        rng = np.random.default_rng(seed)
        return FourierRidge(mean, np.where(scale > 1e-9, scale, 1.0), rng.normal(0, 1 / width, (len(mean), n)),
                            rng.uniform(0, 2 * np.pi, n))

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Fourier features and a constant; far outliers are pulled in to six deviations."""
        z = np.clip((stats - self.mean) / self.scale, -6, 6)
        waves = np.cos(z @ self.frequencies + self.phases) * np.sqrt(2 / len(self.phases))
        return np.column_stack([waves, np.ones(len(z))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights


@dataclass(frozen=True)
class QualityModel:
    ridge: FourierRidge
    raw_knots: np.ndarray
    probabilities: np.ndarray

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.ridge.raw(stats), self.raw_knots, self.probabilities), 0.0, 1.0)


def _normal_equations(rows: DataFrame, ridge: FourierRidge) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the features' products with each other and with the labels, added up by partition."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for frame in frames:
            if len(frame):
                x = ridge.features(np.stack(frame["stats"].to_numpy()))
                total = total + x.T @ np.column_stack([x, frame["label"].to_numpy(dtype=float)])
        if np.ndim(total):
            yield pd.DataFrame({"sums": [total.tobytes()]})

    n = len(ridge.phases) + 1
    parts = rows.mapInPandas(run, "sums binary").collect()  # one row for each of FIT_PARTITIONS partitions
    total = sum((np.frombuffer(p["sums"]).reshape(n, n + 1) for p in parts), np.zeros((n, n + 1)))
    return total[:, :n], total[:, n]


def fit(
    docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS,
    n_fourier: int = N_FOURIER, width: float = 3.0, penalty: float = 1e-3, seed: int = 11,
) -> QualityModel:
    """Learn to score texts from ``labels`` (doc_id, and 1 for a good document, else 0).

    At most ``max_rows`` labelled documents are used.  A quarter of them only
    calibrates.  Without any labelled text every score is 0.5.
    """
    found = append_columns(
        labelled_texts(docs, labels, label, max_rows=max_rows), "text",
        [StructField("stats", ArrayType(DoubleType()))], lambda block: [list(statistics(block))], keep=["label"])
    found = cut_lineage(found.withColumn("calibrates", F.pmod(F.hash("stats"), F.lit(4)) == 0)
                        .repartition(FIT_PARTITIONS, F.hash("stats")), "quality-training")
    width_of = len(statistics(TextBlock(np.zeros(0, dtype=np.uint8), np.zeros(2, dtype=np.int64)))[0])
    cells = [F.col("stats")[i] for i in range(width_of)]
    moments = found.agg(*[F.avg(c) for c in cells], *[F.stddev_pop(c) for c in cells]).first()
    if moments[0] is None:
        empty = FourierRidge.draw(np.zeros(width_of), np.ones(width_of), 1, width, seed)
        ridge = FourierRidge(empty.mean, empty.scale, empty.frequencies, empty.phases, np.zeros(2))
        return QualityModel(ridge, np.zeros(1), np.full(1, 0.5))
    plain = FourierRidge.draw(np.array(moments[:width_of]), np.array(moments[width_of:]), n_fourier, width, seed)
    products, targets = _normal_equations(found.where(~F.col("calibrates")).coalesce(FIT_PARTITIONS), plain)
    count = max(products[-1, -1], 1.0)
    weights = np.linalg.solve(products + penalty * count * np.eye(len(products)) / len(products), targets)
    ridge = FourierRidge(plain.mean, plain.scale, plain.frequencies, plain.phases, weights)

    def raw(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"raw": ridge.raw(np.stack(frame["stats"].to_numpy())),
                                    "label": frame["label"].astype(float)})

    scored = found.where("calibrates").mapInPandas(raw, "raw double, label double")
    if scored.isEmpty():
        return QualityModel(ridge, np.array([0.0, 1.0]), np.array([0.0, 1.0]))
    steps = IsotonicRegression(featuresCol="raw", labelCol="label").fit(scored)
    return QualityModel(ridge, steps.boundaries.toArray(), steps.predictions.toArray())


def score(docs: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``: the probability that a document is good.

    A null text is scored like an empty one.  ``keep`` names the input columns to return.
    """
    return append_columns(docs, text, [StructField("score", DoubleType())],
                          lambda block: [model.score(statistics(block))], keep)


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with their own columns only."""
    names = docs.columns
    own = [f"own_{i}" for i in range(len(names))]
    scored = score(docs.toDF(*own), model, own[names.index(text)])
    return scored.where(F.col("score") >= threshold).select(*own).toDF(*names)
