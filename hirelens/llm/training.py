"""Labelled rows for the models: a bounded, repeatable sample joined to its texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 20_000


def labelled_texts(
    docs: DataFrame, labels: DataFrame, label: str, key: str = "doc_id", text: str = "text",
    max_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """(text, label): texts of at most ``max_rows`` labelled documents.

    The sample takes the keys with the smallest hashes, so it is the same in
    every run.  Rows without key, label or text are left out.
    """
    chosen = (
        labels.select(F.col(key).alias("key"), F.col(label).alias("label"))
        .where(F.col("key").isNotNull() & F.col("label").isNotNull())
        .groupBy("key").agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("key"), "key").limit(max_rows)
    )
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    # At most max_rows pairs of key and label are broadcast.
    return texts.join(F.broadcast(chosen), "key").select("text", "label")
