"""Ranked recommendation lists: building, scaling, hydrating, blending and decoding.

A list is a table ``(owner, rank, job_id, score)`` with rank from 1.  Every
top-k is a ``row_number <= k`` window, which Spark cuts inside each map task
(``WindowGroupLimit``) before shuffling by owner, so even an owner with a
third of all rows only ships k rows per task.
"""

from __future__ import annotations

import re

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from hirelens.functions.ratings import rating
from hirelens.functions.scoring import scale_into_five
from hirelens.operators.events import distinct_events, last_event
from hirelens.operators.overlaps import blocks_for, most_shared
from hirelens.session import cut_lineage


def top_k_scaled(scored: DataFrame, owner: str, item: str, value: str, k: int = 20) -> DataFrame:
    """Keep the k largest ``value`` per owner (ties by smaller item), rank from 1, and scale into (0, 5]."""
    w = Window.partitionBy(owner).orderBy(F.col(value).desc(), F.col(item).asc())
    top = scored.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= F.lit(k))
    whole = Window.partitionBy(owner)
    return top.withColumn(
        "score",
        scale_into_five(F.col(value).cast("double"), F.min(value).over(whole).cast("double"),
                        F.max(value).over(whole).cast("double")),
    )


def touched_job_recs(events: DataFrame, k: int = 20) -> DataFrame:
    """Per user, the k jobs with the most events (ties by smaller job_id), scored into (0, 5]."""
    base = events.where(F.col("user_id").isNotNull() & F.col("job_id").isNotNull())
    counts = base.groupBy("user_id", "job_id").agg(F.countDistinct("seq").alias("n"))
    return top_k_scaled(counts, "user_id", "job_id", "n", k).select("user_id", "rank", "job_id", "n", "score")


def scale_scores(events: DataFrame, k: int = 20, scheme: str = "serving") -> DataFrame:
    """Per user the k jobs with the largest summed rating, rescaled into (0, 5]."""
    rated = distinct_events(
        events.where(F.col("user_id").isNotNull() & F.col("job_id").isNotNull())
        .select("seq", "user_id", "job_id", rating("behavior", scheme).alias("r"))
        .where(F.col("r").isNotNull())
    )
    raw = rated.groupBy("user_id", "job_id").agg(F.sum("r").alias("raw"))
    return top_k_scaled(raw, "user_id", "job_id", "raw", k).select("user_id", "rank", "job_id", "raw", "score")


def user_job_pairs(events: DataFrame) -> DataFrame:
    """Distinct (user_id, job_id) with both present."""
    return events.where(F.col("user_id").isNotNull() & F.col("job_id").isNotNull()).select("user_id", "job_id").distinct()


def co_touch_item_recs(events: DataFrame, k: int = 20, heavy_jobs: int = 100, columns: int = 2048) -> DataFrame:
    """Per job a, the k jobs b sharing most distinct users with it (a itself included), scored into (0, 5].

    shared(a, b) counts users who touched both.  Jobs are cut into blocks, and
    every user's job list goes once to each block that holds one of its jobs.
    The block adds the lists up for ``columns`` jobs at a time and keeps each
    job's k best, so no pair of jobs becomes a row.  The longest lists, of more
    than ``heavy_jobs`` jobs, are compared as bits (see ``overlaps.most_shared``).
    """
    lists = cut_lineage(user_job_pairs(events).groupBy("user_id").agg(F.collect_list("job_id").alias("jobs")).select("jobs"), "job-lists")
    blocks = blocks_for(lists.agg(F.sum(F.size("jobs"))).first()[0] or 0)
    spread = lists.select("jobs", F.explode(F.array_distinct(F.transform("jobs", lambda j: F.pmod(j, F.lit(blocks))))).alias("block"))

    def best(users: pa.Table) -> pa.Table:
        block = users["block"][0].as_py()
        parts = most_shared(pa.concat_arrays(users["jobs"].chunks), block, blocks, k, heavy_jobs, columns)
        return pa.Table.from_pandas(pd.concat(parts), schema, preserve_index=False)

    schema = pa.schema([("a", pa.int64()), ("rank", pa.int32()), ("b", pa.int64()), *[(c, pa.int64()) for c in ("shared", "least", "most")]])
    top = spread.repartition(blocks, "block").groupBy("block").applyInArrow(
        best, "a long, rank int, b long, shared long, least long, most long")
    score = scale_into_five(*[F.col(c).cast("double") for c in ("shared", "least", "most")])
    return top.select(F.col("a").alias("job_id"), "rank", F.col("b").alias("similar_job_id"), "shared", score.alias("score"))


def last_item_neighbors(events: DataFrame, item_recs: DataFrame) -> DataFrame:
    """For each user, the job-to-job list of the job in their newest event (any behaviour)."""
    last = last_event(events.select("user_id", "seq", "job_id")).select("user_id", F.col("job_id").alias("anchor_job_id"))
    recs = item_recs.select(F.col("job_id").alias("anchor_job_id"), "rank", "similar_job_id", "score")
    return last.join(recs, "anchor_job_id").select("user_id", "anchor_job_id", "rank", "similar_job_id", "score")


def hydrate_ranked(recs: DataFrame, postings: DataFrame) -> DataFrame:
    """Catalog rows for ranked ids; unknown ids dropped, ranks kept as they were."""
    cat = postings.select("job_id", "title", "category", "location", "level", "salary")
    return recs.join(cat, "job_id").select(
        "user_id", "rank", "job_id", "score", "title", "category", "location", "level", "salary"
    )


def hydrate_lookup(recs: DataFrame, first_rows: DataFrame) -> DataFrame:
    """Every list row with the first catalog row of its id; unknown ids keep null columns."""
    cat = first_rows.select("job_id", "title", "location", "level", "salary")
    return recs.join(cat, "job_id", "left").select("user_id", "rank", "job_id", "score", "title", "location", "level", "salary")


def lookup_recs(recs: DataFrame, keys: DataFrame, key: str = "user_id") -> DataFrame:
    """Stored lists of the requested owners (exact match); unknown keys give nothing."""
    return recs.join(keys.select(F.col(key)).distinct(), key, "left_semi")


def blend_lists(a: DataFrame, b: DataFrame, n: int = 10, owner: str = "user_id") -> DataFrame:
    """Top n of list a, then top n of list b; a job keeps its first place; rank renumbered from 1.

    ``a`` and ``b`` are (owner, rank, job_id) lists.  Owners come from ``a``.
    """
    la = a.where(F.col("rank") <= n).select(owner, "job_id", F.lit(0).alias("src"), "rank")
    lb = (
        b.join(a.select(owner).distinct(), owner, "left_semi")
        .where(F.col("rank") <= n).select(owner, "job_id", F.lit(1).alias("src"), "rank")
    )
    first = la.unionByName(lb).groupBy(owner, "job_id").agg(F.min(F.struct("src", "rank")).alias("_p"))
    w = Window.partitionBy(owner).orderBy(F.col("_p.src"), F.col("_p.rank"))
    return first.select(
        owner, F.row_number().over(w).cast("int").alias("rank"), "job_id", (F.col("_p.src") == 0).alias("from_a")
    )


def decode_recs(index_recs: DataFrame, dictionary: DataFrame, owner: str = "user_id") -> DataFrame:
    """Dense-index lists (owner, rank, idx) back to names, as rows and as the ordered list ``names``.

    ``dictionary`` maps (value, idx).  The list is re-nested per owner from
    at most k rows, so its size is bounded by the list length.
    """
    rows = index_recs.join(dictionary.select("idx", "value"), "idx", "left")
    lists = rows.groupBy(owner).agg(F.array_sort(F.collect_list(F.struct("rank", "value"))).alias("_l"))
    names = lists.select(owner, F.transform("_l", lambda x: x["value"]).alias("names"))
    return rows.join(names, owner).select(owner, "rank", "idx", "value", "names")


# Parts that Java and Python read alike: escaped signs and classes, plain character sets, repeat counts.
_SHARED_SYNTAX = r"\\[dwsDWSbB]|\\[^A-Za-z0-9]|\[\^?[^\[\]\\&^]+\]|(?<=[^*+?{(|^])\{\d{1,3}(?:,\d{0,3})?\}"


@F.pandas_udf(BooleanType())
def _is_pattern(texts: pd.Series) -> pd.Series:
    """Whether each text is a regular expression that Spark's Java accepts.

    Python checks it, so signs that only one of the two takes literally, such as
    an open brace, must be part of the syntax they share.
    """

    def valid(text: str) -> bool:
        if re.search(r"[{}\[\]\\]|\(\?", re.sub(_SHARED_SYNTAX, "", text)):
            return False
        try:
            re.compile(text)
        except re.error:
            return False
        return True

    return texts.map(valid)


def content_group_recs(events: DataFrame, postings: DataFrame, n: int = 3, max_groups: int = 100_000) -> DataFrame:
    """Postings of the same title group as the user's last job, or of other groups after a negative event.

    The group is the second ``_``-separated piece of the last event's title
    copy.  After ``ignore`` or ``hated`` the candidates are titles that do
    *not* contain the group (as a case-sensitive regular expression, or as
    plain text where it is no valid one), otherwise titles that do.  Each distinct (group, sign) is matched against
    the catalog once; the distinct groups are counted first and only
    broadcast when at most ``max_groups`` exist.
    """
    last = last_event(events.select("user_id", "seq", "job_id", "job", "behavior"))
    parts = F.split(F.col("job"), "_")
    users = last.where(F.size(parts) >= 2).select(
        "user_id", parts[1].alias("grp"),
        F.coalesce(F.col("behavior").isin("ignore", "hated"), F.lit(False)).alias("negative"),
    )
    groups = users.select("grp", "negative").distinct().withColumn(
        "pattern", F.when(_is_pattern("grp"), F.col("grp")).otherwise(F.concat(F.lit(r"\Q"), "grp", F.lit(r"\E"))))
    n_groups = groups.count()
    if n_groups > max_groups:
        raise ValueError(f"{n_groups} distinct title groups exceed the broadcast bound {max_groups}")
    cand = postings.select("job_id", "title")
    matches = F.regexp_like(cand["title"], groups["pattern"])
    cond = F.when(groups["negative"], ~matches).otherwise(matches)
    joined = cand.join(F.broadcast(groups), cond)
    w = Window.partitionBy("grp", "negative").orderBy("job_id")
    top = joined.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return users.join(top, ["grp", "negative"]).select("user_id", "grp", "negative", "rank", "job_id")
