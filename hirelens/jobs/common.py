"""Inputs shared by several jobs, derived from the tables by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators.catalog import current_postings
from hirelens.operators.profiles import short_term_profile
from hirelens.operators.recs import co_touch_item_recs, touched_job_recs
from hirelens.operators.search import build_search_index
from hirelens.sources import tables


def postings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The catalog with one current row per job_id."""
    return current_postings(tables.job_catalog(spark, table_dir))


def index(spark: SparkSession, table_dir: str) -> DataFrame:
    return build_search_index(postings(spark, table_dir))


def profile(spark: SparkSession, table_dir: str) -> DataFrame:
    return short_term_profile(tables.interactions(spark, table_dir), postings(spark, table_dir))


def searcher_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """The events of users who made search requests, all that ranking these requests needs to know of users."""
    who = request_targets(spark, table_dir).withColumnRenamed("target", "user_id")
    return tables.interactions(spark, table_dir).join(who, "user_id", "left_semi")


def user_recs(spark: SparkSession, table_dir: str) -> DataFrame:
    return touched_job_recs(tables.interactions(spark, table_dir))


def item_recs(spark: SparkSession, table_dir: str) -> DataFrame:
    return co_touch_item_recs(tables.interactions(spark, table_dir))


def request_targets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Distinct non-null usernames of the search requests, as column ``target``."""
    req = tables.search_requests(spark, table_dir)
    return req.where(F.col("username").isNotNull()).select(F.col("username").alias("target")).distinct()
