"""Reading, writing and publishing jobs.

Jobs that write take a fresh folder under the session's checkpoint folder
(``spark.checkpoint.dir``), so they never touch existing data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.jobs import common
from hirelens.operators import catalog as C
from hirelens.operators import events as E
from hirelens.operators import features as FE
from hirelens.session import scratch_path
from hirelens.sources import files, tables


def load_event_window(spark: SparkSession, table_dir: str) -> DataFrame:
    """Entity-event rows from 2025-08-01 to 2026-01-01 UTC, both ends inclusive."""
    return files.load_event_window(tables.entity_log(spark, table_dir))


def load_rating_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed ratings from ``::`` lines; unparsable lines are written to a quarantine table."""
    lines = files.read_rating_lines(spark, f"{table_dir.rstrip('/')}/rating_lines.parquet")
    valid, quarantine = files.parse_rating_lines(lines)
    files.write_new(quarantine, scratch_path(spark, "rating-lines-quarantine"))
    return valid


def save_artifacts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the id dictionary and the touched-job lists as Parquet and read the lists back."""
    events = tables.interactions(spark, table_dir)
    back = files.save_artifacts(
        spark,
        {"id_dictionary": FE.id_dictionary(events), "touched_job_recs": common.user_recs(spark, table_dir)},
        scratch_path(spark, "artifacts"),
    )
    return back["touched_job_recs"].select("user_id", "rank", "job_id", "n", "score")


def publish_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Publish catalog rows as whole documents by job_id (last applied wins) and read the table back."""
    docs = C.publish_documents(tables.job_catalog(spark, table_dir))
    path = files.publish_snapshot(docs, scratch_path(spark, "documents"), 0)
    return spark.read.schema(docs.schema).parquet(path)


def copy_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Copy the catalog from Parquet to JSON and read it back with the Parquet schema."""
    return files.copy_table(
        spark, f"{table_dir.rstrip('/')}/job_catalog.parquet", scratch_path(spark, "catalog-json"), "parquet", "json"
    )


def flatten_seeded_catalog(spark: SparkSession, table_dir: str) -> DataFrame:
    """Split the nested older catalog into a posting table and an event table; returns the events."""
    items = tables.seeded_jobs(spark, table_dir)
    root = scratch_path(spark, "seeded")
    files.write_new(items.drop("tag"), f"{root}/postings")
    ev = E.flatten_tagged_events(items)
    ev.write.mode("append").parquet(f"{root}/events")
    return spark.read.schema(ev.schema).parquet(f"{root}/events")
