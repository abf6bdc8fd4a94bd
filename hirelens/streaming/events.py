"""Streaming jobs over the event intake and the interaction log.

Every stream first drops copies by its arrival key (``post_id`` or ``seq``)
with Spark's streaming de-duplication, whose state is spread over tasks by
that key, so a replay in any later micro-batch is recognised.  Keyed results
then come from

* a streaming aggregation in update mode (latest event per user, current
  row per user and job), whose partial aggregation runs before the shuffle
  so a very active user sends one row per task and batch, merged into a
  snapshot table per micro-batch; or
* a per-user state table of at most ``k`` events (short-term profile),
  updated in each micro-batch with a top-k window that Spark cuts inside
  every map task before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.functions.ratings import rating
from hirelens.operators.profiles import fold_profile, facet_rows
from hirelens.streaming.runner import SnapshotTable, read_attempts, read_stream, run_available, write_attempt

EVENT_POST_SCHEMA = "post_id long, received_at timestamp_ntz, body string"
INTERACTION_SCHEMA = (
    "seq long, ts timestamp_ntz, user_id string, job_id long, behavior string, job string, category string, "
    "location string, level string, skills array<string>, salary int"
)
LOG_SCHEMA = (
    "post_id bigint, received_at timestamp_ntz, user_id string, job_id bigint, behavior string, status string, "
    "title string, skills array<string>, level string, location string, category string, salary int, "
    "event_time timestamp_ntz"
)
QUARANTINE_SCHEMA = "post_id bigint, received_at timestamp_ntz, body string, reason string"
LATEST_SCHEMA = (
    "user_id string, seq bigint, ts timestamp_ntz, job_id bigint, behavior string, job string, location string, "
    "level string, category string, n_events bigint"
)
UPSERT_SCHEMA = (
    "user_id string, job_id bigint, first_seq bigint, last_seq bigint, n_events bigint, ts timestamp_ntz, "
    "behavior string, job string, category string, location string, level string, skills array<string>, salary int"
)
PROFILE_SCHEMA = "user_id string, facet string, value string, score double, n int"
HELD_SCHEMA = "user_id string, seq bigint, job_id bigint, rating double"
PROFILE_FACETS = ("title", "category", "location", "level")


# ---------------------------------------------------------------- posted events

def _kind(path: str) -> F.Column:
    """The JSON type of the value at ``path`` of the parsed body ``v`` (null when absent)."""
    return F.expr(f"schema_of_variant(variant_get(v, '{path}'))")


def _is_text(path: str) -> F.Column:
    return F.coalesce(_kind(path) == F.lit("STRING"), F.lit(False))


def _text(path: str) -> F.Column:
    return F.expr(f"try_variant_get(v, '{path}', 'string')")


def validate_posts(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse JSON bodies into typed events and a quarantine of invalid bodies with a reason.

    A body is valid when it is a JSON object with a non-empty text
    ``userid``, a ``jobId`` that is an integer number or a text of digits,
    and a text ``behavior``.  Other keys are optional.
    """
    v = F.expr("try_parse_json(body)")
    parsed = posts.select("post_id", "received_at", "body", v.alias("v"))
    job_kind = _kind("$.jobId")
    job_text = _text("$.jobId")
    job_id = F.when(job_kind == "BIGINT", F.expr("try_variant_get(v, '$.jobId', 'bigint')")).when(
        (job_kind == "STRING") & job_text.rlike(r"^[0-9]+$"), F.expr("try_cast(try_variant_get(v, '$.jobId', 'string') AS BIGINT)"))
    user = _text("$.userid")
    reason = (
        F.when(F.col("v").isNull() | ~F.expr("schema_of_variant(v)").startswith("OBJECT"), F.lit("not a JSON object"))
        .when(~_is_text("$.userid") | (F.length(user) == 0), F.lit("missing or empty userid"))
        .when(job_id.isNull(), F.lit("missing or malformed jobId"))
        .when(~_is_text("$.behavior"), F.lit("missing behavior"))
    )
    checked = parsed.withColumn("reason", reason).withColumn("_job_id", job_id)
    quarantine = checked.where(F.col("reason").isNotNull()).select("post_id", "received_at", "body", "reason")
    behavior = F.lower(_text("$.behavior"))
    pieces = F.transform(F.split(_text("$.skill"), ","), lambda s: F.trim(s))
    valid = checked.where(F.col("reason").isNull()).select(
        "post_id", "received_at", user.alias("user_id"), F.col("_job_id").alias("job_id"), behavior.alias("behavior"),
        F.when(behavior == "apply", "Applied").when(behavior == "view", "Viewed").when(behavior == "ignore", "Ignored")
        .otherwise("Disliked").alias("status"),
        _text("$.job").alias("title"),
        F.filter(pieces, lambda s: F.length(s) > 0).alias("skills"),
        _text("$.level").alias("level"), _text("$.location").alias("location"),
        _text("$.category").alias("category"),
        F.expr("try_variant_get(v, '$.salary', 'int')").alias("salary"),
        F.expr("try_variant_get(v, '$.time', 'timestamp_ntz')").alias("event_time"),
    )
    return valid, quarantine


def ingest_event_posts(spark: SparkSession, source: str, log_root: str, quarantine_root: str, checkpoint: str,
                       max_files: int | None = None) -> None:
    """Stream posted bodies into an append-only event log and a quarantine, each post once."""
    posts = read_stream(spark, source, EVENT_POST_SCHEMA, max_files).dropDuplicates(["post_id"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        valid, bad = validate_posts(batch)
        # A new attempt folder per batch; readers keep one attempt of each batch.
        write_attempt(valid, log_root, batch_id)
        write_attempt(bad, quarantine_root, batch_id)
        batch.unpersist()

    run_available(posts, on_batch, checkpoint)


def read_log(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """All batches of an append-only log written by ``ingest_event_posts``."""
    df = read_attempts(spark, root)
    return df.select(*[c.split(" ")[0] for c in schema.split(", ")])


# ---------------------------------------------------------------- interaction log

def _interactions(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return read_stream(spark, source, INTERACTION_SCHEMA, max_files).dropDuplicates(["seq"])


def latest_event_per_user(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                          max_files: int | None = None) -> SnapshotTable:
    """Keep the newest event (largest seq) and the event count of every user."""
    cols = ["seq", "ts", "job_id", "behavior", "job", "location", "level", "category"]
    ev = _interactions(spark, source, max_files).where(F.col("user_id").isNotNull())
    agg = ev.groupBy("user_id").agg(F.max_by(F.struct(*cols), "seq").alias("_last"), F.count("*").alias("n_events"))
    table = SnapshotTable(table_root, LATEST_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, batch.select("user_id", "_last.*", "n_events"), ["user_id"])

    run_available(agg, on_batch, checkpoint, "update")
    return table


def interaction_upsert(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                       max_files: int | None = None) -> SnapshotTable:
    """One current row per (user, job): newest payload, first arrival number, event count."""
    payload = ["ts", "behavior", "job", "category", "location", "level", "skills", "salary"]
    ev = _interactions(spark, source, max_files).where(F.col("user_id").isNotNull() & F.col("job_id").isNotNull())
    agg = ev.groupBy("user_id", "job_id").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count("*").alias("n_events"),
        F.max_by(F.struct(*payload), "seq").alias("_p"),
    )
    table = SnapshotTable(table_root, UPSERT_SCHEMA)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch_id, batch.select("user_id", "job_id", "first_seq", "last_seq", "n_events", "_p.*"),
                    ["user_id", "job_id"])

    run_available(agg, on_batch, checkpoint, "update")
    return table


def stream_short_term_profile(spark: SparkSession, source: str, postings: DataFrame, root: str, checkpoint: str,
                              k: int = 10, max_files: int | None = None) -> SnapshotTable:
    """Keep each user's k newest rated events as state and their folded profile current.

    ``postings`` is the static catalog, one row per job_id.  State lives in a
    snapshot table of at most k events per user; each micro-batch merges
    its own top k per user into it and re-folds only the users it touched.
    """
    ev = _interactions(spark, source, max_files).where(F.col("user_id").isNotNull() & F.col("job_id").isNotNull())
    rated = ev.select("user_id", "seq", "job_id", rating("behavior", "serving").alias("rating")).where(
        F.col("rating").isNotNull())
    held = SnapshotTable(f"{root.rstrip('/')}/state", HELD_SCHEMA)
    profile = SnapshotTable(f"{root.rstrip('/')}/profile", PROFILE_SCHEMA)
    facets = postings.select("job_id", *[F.col(f) for f in PROFILE_FACETS if f != "title"], "title")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.persist().sparkSession
        touched = batch.select("user_id").distinct()
        before = held.before(spark_, batch_id)
        candidates = before.join(touched, "user_id", "left_semi").unionByName(batch.select("user_id", "seq", "job_id", "rating"))
        w = Window.partitionBy("user_id").orderBy(F.col("seq").desc())
        newest = candidates.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= F.lit(k))
        kept = before.join(touched, "user_id", "left_anti")
        held.write(kept.unionByName(newest.drop("pos")), batch_id)
        fresh = held.before(spark_, batch_id + 1).join(touched, "user_id", "left_semi")
        fresh = fresh.withColumn("pos", F.row_number().over(w))
        rows = facet_rows(fresh.join(facets, "job_id"), PROFILE_FACETS, ["user_id", "pos", "rating"])
        rows = rows.where(F.col("value").isNotNull())
        profile.merge(batch_id, fold_profile(rows).select("user_id", "facet", "value", "score", "n"), ["user_id"], touched)
        batch.unpersist()

    run_available(rated, on_batch, checkpoint)
    return profile
