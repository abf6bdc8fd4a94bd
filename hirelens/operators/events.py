"""Event-log operators: recency windows, ratings, unnesting and per-user summaries.

The interaction log may carry exact replays (rows equal in ``seq``).  Where a
later step shuffles by user anyway, replays are removed inside that step
(a ``dense_rank`` over ``seq`` gives copies the same place, then a
de-duplication on (user, seq) reuses the same partitioning); elsewhere
``distinct_events`` drops them with one shuffle on ``seq``, a key without skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.facets import level_code
from hirelens.functions.ratings import rating

RECENT_COLUMNS = ["seq", "ts", "job_id", "behavior", "job", "location", "level", "category"]


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per seq (rows equal in seq are copies of one event)."""
    return events.dropDuplicates(["seq"])


def newest_per_user(events: DataFrame, k: int | None, user_col: str = "user_id") -> DataFrame:
    """The k events with the largest seq per user, pos 1 the newest; k None keeps all.

    Replays of one event share a place, so the top-k is exact without a
    separate de-duplication shuffle.  ``dense_rank <= k`` lets Spark cut each
    user's rows to k inside every map task before the shuffle, which bounds
    what a very active user sends to one task.
    """
    w = Window.partitionBy(user_col).orderBy(F.col("seq").desc())
    ranked = events.withColumn("pos", F.dense_rank().over(w).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("pos") <= F.lit(k))
    return ranked.dropDuplicates([user_col, "seq"])


def recent_events(events: DataFrame, k: int | None = 10) -> DataFrame:
    """Each user's k newest events by arrival (seq), not by event time."""
    base = events.where(F.col("user_id").isNotNull()).select("user_id", *RECENT_COLUMNS)
    return newest_per_user(base, k).select("user_id", "pos", *RECENT_COLUMNS)


def last_event(events: DataFrame) -> DataFrame:
    """Newest event (largest seq) per user among events that name a job."""
    base = events.where(F.col("user_id").isNotNull() & F.col("job_id").isNotNull())
    return newest_per_user(base, 1).drop("pos")


def rate_behaviors(events: DataFrame, scheme: str = "serving") -> DataFrame:
    """One row per distinct seq with the behaviour's rating; unrated rows dropped."""
    rated = events.select("seq", "user_id", "job_id", "behavior", rating("behavior", scheme).alias("rating"))
    return distinct_events(rated.where(F.col("rating").isNotNull()))


def encode_level(catalog: DataFrame) -> DataFrame:
    """Level as 1..5 (Fresher..Leader, exact match); anything else null.  Repeats kept."""
    return catalog.select("job_id", "level", level_code(F.col("level")).alias("level_code"))


def explode_skill_events(events: DataFrame) -> DataFrame:
    """One row per event and element of its skills copy, pos 1-based, repeats kept."""
    return (
        distinct_events(events.select("seq", "user_id", "job_id", "behavior", "skills"))
        .select("seq", "user_id", "job_id", "behavior", F.posexplode("skills").alias("pos", "skill"))
        .select("seq", (F.col("pos") + 1).cast("int").alias("pos"), "user_id", "job_id", "behavior", "skill")
    )


def user_item_lists(events: DataFrame) -> DataFrame:
    """Per user, job ids in arrival order (repeats kept) and the list length.

    The list is one value per user by definition, so a user's whole history
    is gathered into one row; ordering is done on the array after the shuffle.
    """
    base = events.where(F.col("user_id").isNotNull() & F.col("job_id").isNotNull()).select("user_id", "seq", "job_id")
    per_event = base.dropDuplicates(["user_id", "seq"])
    lists = per_event.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("seq", "job_id"))).alias("_ev"))
    return lists.select(
        "user_id",
        F.transform("_ev", lambda e: e["job_id"]).alias("jobs"),
        F.size("_ev").cast("int").alias("n"),
    )


def user_item_sets(events: DataFrame) -> DataFrame:
    """One row per (user, job) that occurs, with the number of distinct events."""
    base = events.where(F.col("user_id").isNotNull() & F.col("job_id").isNotNull())
    return base.groupBy("user_id", "job_id").agg(F.countDistinct("seq").alias("n_events"))


def history_summary(events: DataFrame) -> DataFrame:
    """Per (user, job, behaviour): event count and the facets of the earliest such event."""
    base = events.where(F.col("user_id").isNotNull() & F.col("job_id").isNotNull())
    first = F.min_by(F.struct("job", "location", "level", "category"), F.col("seq"))
    agg = base.groupBy("user_id", "job_id", "behavior").agg(
        F.countDistinct("seq").alias("n"), first.alias("_f")
    )
    return agg.select("user_id", "job_id", "behavior", "n", "_f.job", "_f.location", "_f.level", "_f.category")


def enrich_interactions(events: DataFrame, postings: DataFrame) -> DataFrame:
    """Every event with the current catalog facets and comma-joined skills (left join)."""
    cat = postings.select(
        "job_id", "title", "category", "location", "level", "salary",
        F.array_join("skills", ",").alias("skills_text"),
    )
    ev = distinct_events(events.select("seq", "user_id", "job_id", "behavior"))
    return ev.join(cat, "job_id", "left").select(
        "seq", "user_id", "job_id", "behavior", "title", "category", "location", "level", "salary", "skills_text"
    )


# Nested behaviour arrays of the older catalog that hold positive events.
SEEDED_POSITIVE = ("apply", "search", "view")


def flatten_tagged_events(items: DataFrame, behaviors: tuple[str, ...] = SEEDED_POSITIVE) -> DataFrame:
    """One row per element of the items' nested ``tag.<behavior>`` arrays, in one scan.

    Columns owner_job_id, source (the array), pos (1-based), then the
    element's fields; a null or empty array gives no rows.
    """
    def tagged_array(b: str) -> F.Column:
        arr = F.coalesce(F.col(f"tag.{b}"), F.array().cast(items.schema["tag"].dataType[b].dataType))
        return F.transform(arr, lambda e, i: F.struct(F.lit(b).alias("source"), (i + 1).alias("pos"), e.alias("e")))

    tagged = F.flatten(F.array(*[tagged_array(b) for b in behaviors]))
    return items.select(F.col("job_id").alias("owner_job_id"), F.inline(tagged)).select(
        "owner_job_id", "source", F.col("pos").cast("int").alias("pos"),
        F.col("e.userid").alias("user_id"), F.col("e.job_id").alias("job_id"), F.col("e.job").alias("job"),
        F.col("e.skill").alias("skills"), F.col("e.level").alias("level"), F.col("e.location").alias("location"),
        F.col("e.salary").alias("salary"), F.col("e.behavior").alias("behavior"), F.col("e.time").alias("time"),
    )
