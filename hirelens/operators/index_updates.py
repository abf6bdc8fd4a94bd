"""Keeping a stored search index in step with the catalog, re-post by re-post."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.search import index_entries

INDEX_SCHEMA = "field string, term string, job_id long"


def posting_versions(catalog: DataFrame) -> DataFrame:
    """One row per job_id and posted_at, with its number in time order as ``version``.

    Of rows that share both, the one with the smallest title counts, then the
    smallest category, location, level and skills, nulls first.
    """
    tie = [F.col(c).asc_nulls_first() for c in ("title", "category", "location", "level", "skills")]
    first = Window.partitionBy("job_id", "posted_at").orderBy(*tie)
    kept = catalog.where("job_id is not null").withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")
    return kept.withColumn("version", F.row_number().over(Window.partitionBy("job_id").orderBy("posted_at")))


def index_changes(catalog: DataFrame, after: datetime | None = None) -> DataFrame:
    """The terms that each version of a posting adds to and removes from its fields.

    A version is compared with the one before it inside the row, so an unchanged
    term never becomes a row.  With ``after``, only versions posted later count.
    """
    none = F.array().cast("array<struct<field:string,term:string>>")
    rows = posting_versions(catalog).select("job_id", "version", "posted_at", index_entries().alias("now"))
    rows = rows.withColumn("before", F.coalesce(F.lag("now").over(Window.partitionBy("job_id").orderBy("version")), none))
    if after is not None:
        rows = rows.where(F.col("posted_at") > F.lit(after))

    def marked(terms: F.Column, change: str) -> F.Column:
        return F.transform(terms, lambda t: F.struct(t["field"].alias("field"), t["term"].alias("term"), F.lit(change).alias("change")))

    changed = F.concat(marked(F.array_except("now", "before"), "add"), marked(F.array_except("before", "now"), "remove"))
    return rows.select("job_id", "version", "posted_at", F.inline(changed))


def apply_changes(index: DataFrame, changes: DataFrame) -> DataFrame:
    """The index after all changes: a term's newest change decides.  Changes applied before alter nothing."""
    triple = ["field", "term", "job_id"]
    newest = changes.groupBy(*triple).agg(F.max_by("change", "version").alias("change"))
    return index.join(newest.select(*triple), triple, "left_anti").select(*triple).unionByName(
        newest.where("change = 'add'").select(*triple))
