"""Catalog reductions: one posting row per job_id.

The catalog may hold re-posts (same job_id, edited fields) and exact repeats.
``current_postings`` keeps the latest posted_at, ties by smaller title;
``first_postings`` keeps the earliest.  Both are a top-1 per key, which Spark
plans as a partial ``WindowGroupLimit`` before the shuffle on job_id, so a
re-posted key never moves more than one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

POSTING_COLUMNS = ["job_id", "title", "category", "location", "level", "skills", "salary", "image", "posted_at"]


def _one_per_job(catalog: DataFrame, latest: bool) -> DataFrame:
    order = F.col("posted_at").desc() if latest else F.col("posted_at").asc()
    w = Window.partitionBy("job_id").orderBy(order, F.col("title").asc())
    return (
        catalog.where(F.col("job_id").isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def current_postings(catalog: DataFrame) -> DataFrame:
    """One row per job_id: the latest posted_at, ties by smaller title."""
    return _one_per_job(catalog, latest=True)


def first_postings(catalog: DataFrame) -> DataFrame:
    """One row per job_id: the earliest posted_at, ties by smaller title."""
    return _one_per_job(catalog, latest=False)


def default_items(catalog: DataFrame, n: int = 10) -> DataFrame:
    """The default list for users without history: the n smallest job_id, not popularity.

    Columns rank, job_id, title (title of the posting's current row).
    """
    top = current_postings(catalog.select("job_id", "title", "posted_at"))
    w = Window.orderBy("job_id")
    # A global top-n: Spark runs TakeOrderedAndProject-style limits per partition first.
    head = top.orderBy("job_id").limit(n)
    return head.select(F.row_number().over(w).cast("int").alias("rank"), "job_id", "title")


def publish_documents(catalog: DataFrame) -> DataFrame:
    """Apply catalog rows as whole-document replacements, in posted_at then title order.

    The last applied row of each job_id wins, fields missing in it stay null,
    and exact repeats change nothing.
    """
    w = Window.partitionBy("job_id").orderBy(F.col("posted_at").desc(), F.col("title").desc())
    return (
        catalog.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
        .select(*POSTING_COLUMNS)
    )
