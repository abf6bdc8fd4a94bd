"""Event-analytics jobs over the interaction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.jobs import common
from hirelens.operators import events as E
from hirelens.operators import pairs as P
from hirelens.operators import profiles as PR
from hirelens.sources import tables


def recent_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each user's ten newest events by arrival."""
    return E.recent_events(tables.interactions(spark, table_dir), 10)


def rate_behaviors(spark: SparkSession, table_dir: str) -> DataFrame:
    """Serving-scheme rating of every distinct event that has one."""
    return E.rate_behaviors(tables.interactions(spark, table_dir), "serving")


def encode_level(spark: SparkSession, table_dir: str) -> DataFrame:
    """Level code 1..5 of every catalog row."""
    return E.encode_level(tables.job_catalog(spark, table_dir))


def explode_skill_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per event and skill of its skills copy."""
    return E.explode_skill_events(tables.interactions(spark, table_dir))


def user_item_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each user's jobs in arrival order."""
    return E.user_item_lists(tables.interactions(spark, table_dir))


def user_item_sets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each user's distinct jobs with their event counts."""
    return E.user_item_sets(tables.interactions(spark, table_dir))


def history_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per user, job and behaviour: count and first-seen facets."""
    return E.history_summary(tables.interactions(spark, table_dir))


def enrich_interactions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every distinct event with the current catalog facets."""
    return E.enrich_interactions(tables.interactions(spark, table_dir), common.postings(spark, table_dir))


def facet_rating_lists(spark: SparkSession, table_dir: str) -> DataFrame:
    """(value, rating) per facet of each user's last ten events."""
    return PR.facet_rating_lists(tables.interactions(spark, table_dir), 10)


def short_term_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Halving-fold taste per user, facet and value over the last ten rated events."""
    return common.profile(spark, table_dir)


def profile_query_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Search text of each user's strong tastes (score >= 2.5)."""
    return PR.profile_query_text(common.profile(spark, table_dir), distinct=False)


def item_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counted earlier-to-later job pairs within users."""
    return P.item_pairs(tables.interactions(spark, table_dir))


def enrich_pairs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counted job pairs with catalog facets on both ends."""
    return P.enrich_pairs(P.item_pairs(tables.interactions(spark, table_dir)), common.postings(spark, table_dir))


def co_viewers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Users sharing a job with each requesting user."""
    return P.co_viewers(tables.interactions(spark, table_dir), common.request_targets(spark, table_dir))


def co_view_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per requesting user and job, the co-viewers' event count."""
    return P.co_view_counts(tables.interactions(spark, table_dir), common.request_targets(spark, table_dir))


def co_view_counts_top(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every job that each requesting user's co-viewers touched, most events first, with its skills."""
    counts = P.co_view_counts(tables.interactions(spark, table_dir), common.request_targets(spark, table_dir),
                              ("job", "skills", "location", "level"))
    return counts.select("target", "rank", "job_id", "n", "job", "skills", "location", "level")
