"""Readers for the job-board tables.

Each table is one Parquet dataset ``<table_dir>/<name>.parquet``.  Readers
only declare the scan; Catalyst prunes columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirelens.session import apply_required_conf


def read_table(spark: SparkSession, table_dir: str, name: str, fmt: str = "parquet", options: dict[str, str] | None = None,
               schema: str | StructType | None = None) -> DataFrame:
    """Scan ``<table_dir>/<name>.<fmt>``; also applies the session settings the jobs rely on.

    ``options`` go to Spark's reader.  Text formats should come with a ``schema``;
    without one Spark reads the files twice to guess it.
    """
    apply_required_conf(spark)
    reader = spark.read.format(fmt).options(**(options or {}))
    return (reader.schema(schema) if schema else reader).load(f"{table_dir.rstrip('/')}/{name}.{fmt}")


def interactions(spark: SparkSession, table_dir: str, fmt: str = "parquet", options: dict[str, str] | None = None,
                 schema: str | StructType | None = None) -> DataFrame:
    """The interaction log: seq, ts, user_id, job_id, behavior and the posting's facets at event time."""
    return read_table(spark, table_dir, "interactions", fmt, options, schema)


def job_catalog(spark: SparkSession, table_dir: str, fmt: str = "parquet", options: dict[str, str] | None = None,
                schema: str | StructType | None = None) -> DataFrame:
    return read_table(spark, table_dir, "job_catalog", fmt, options, schema)


def seeded_jobs(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "seeded_jobs")


def search_requests(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "search_requests")


def result_clicks(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "result_clicks")


def ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "ratings")


def rating_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "rating_lines")


def entity_log(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "entity_log")


def event_posts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "event_posts")


def synonym_rules(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "synonym_rules")
