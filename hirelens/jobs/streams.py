"""Streaming jobs: each reads a table as a file stream, runs it to the end and returns the result table.

Checkpoints and output tables live in fresh folders under the session's
checkpoint folder.  The operators in ``hirelens.streaming`` take explicit
paths, so a deployment points them at its own source, table and checkpoint
locations and keeps the stream running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.jobs import common
from hirelens.session import scratch_path
from hirelens.streaming import events as S


def _table(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def ingest_event_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed event log of the valid posted bodies (invalid ones go to a quarantine table)."""
    root = scratch_path(spark, "event-intake")
    S.ingest_event_posts(spark, _table(table_dir, "event_posts"), f"{root}/log", f"{root}/quarantine",
                         f"{root}/_checkpoint")
    return S.read_log(spark, f"{root}/log", S.LOG_SCHEMA)


def interaction_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current row per (user, job) of the streamed interaction log."""
    root = scratch_path(spark, "interaction-upsert")
    table = S.interaction_upsert(spark, _table(table_dir, "interactions"), f"{root}/table", f"{root}/_checkpoint")
    return table.current(spark)


def latest_event_per_user(spark: SparkSession, table_dir: str) -> DataFrame:
    """Newest event per user of the streamed interaction log."""
    root = scratch_path(spark, "latest-event")
    table = S.latest_event_per_user(spark, _table(table_dir, "interactions"), f"{root}/table", f"{root}/_checkpoint")
    return table.current(spark)


def stream_short_term_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Short-term taste kept current over the streamed interaction log."""
    root = scratch_path(spark, "live-profile")
    table = S.stream_short_term_profile(
        spark, _table(table_dir, "interactions"), common.postings(spark, table_dir), root, f"{root}/_checkpoint")
    return table.current(spark)
