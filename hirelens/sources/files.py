"""File formats, artifact folders and publishing sinks.

Writers never overwrite: a published table is a new folder (a snapshot), so
a retried or replayed write cannot damage an earlier one, and readers pick
the snapshot they want.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RATING_LINE_SCHEMA = "line_no long, line string"


def utc_instant(value: str | datetime) -> F.Column:
    """A timestamp literal for an instant given as UTC text or a naive UTC datetime."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else value
    return F.lit(text.replace(" ", "T") + ("" if text.endswith("Z") else "Z")).cast("timestamp")


def load_event_window(
    log: DataFrame, start: str = "2025-08-01 00:00:00", end: str = "2026-01-01 00:00:00",
    time_col: str = "event_time", cols: tuple[str, ...] = ("entity_id", "target_entity_id", "event"),
) -> DataFrame:
    """Rows with start <= time <= end (UTC instants, both inclusive), projected to ``cols``.

    The range predicate reaches the Parquet scan as pushed filters.
    """
    return log.where(F.col(time_col).between(utc_instant(start), utc_instant(end))).select(*cols)


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``user::item::rating::epoch_s`` lines into (ratings, quarantine).

    A line is trimmed of surrounding white space (carriage returns included)
    and must have exactly four fields: two long ids, a numeric rating and a
    long epoch.  Everything else goes to the quarantine with its raw text.
    """
    trimmed = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    fields = F.split(trimmed, "::", -1)
    parsed = lines.select(
        "line_no", "line", F.size(fields).alias("_n"),
        fields[0].alias("_u"),
        fields[1].alias("_i"), fields[2].alias("_r"), fields[3].alias("_e"),
    ).select(
        "line_no", "line", "_n",
        F.expr("try_cast(_u AS BIGINT)").alias("user_id"),
        F.expr("try_cast(_i AS BIGINT)").alias("item_id"),
        F.expr("try_cast(_r AS FLOAT)").alias("rating"),
        F.expr("try_cast(_e AS BIGINT)").alias("epoch_s"),
    )
    ok = (
        (F.col("_n") == 4) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
        & F.col("rating").isNotNull() & F.col("epoch_s").isNotNull()
    )
    valid = parsed.where(ok).select("line_no", "user_id", "item_id", "rating", "epoch_s")
    quarantine = parsed.where(~ok | ok.isNull()).select(
        "line_no", "line",
        F.when(F.col("_n") != 4, F.lit("field count")).otherwise(F.lit("unparsable field")).alias("reason"),
    )
    return valid, quarantine


def read_rating_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a (line_no, line) table with its declared schema."""
    return spark.read.schema(RATING_LINE_SCHEMA).format(fmt).load(path)


# Text formats keep full microsecond timestamps (their default drops to milliseconds).
TEXT_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


RATINGS_CSV_SCHEMA = "user_id long, item_id long, rating float, epoch_s long"


def read_ratings_csv(spark: SparkSession, path: str, header: bool = True,
                     schema: str = RATINGS_CSV_SCHEMA) -> DataFrame:
    """Ratings from CSV files with a declared schema (no inference pass over the data)."""
    return spark.read.schema(schema).option("header", str(header).lower()).csv(path)


def append_rows(df: DataFrame, target: str, fmt: str = "parquet") -> None:
    """Bulk-append rows to a table folder; existing files are never touched.  CSV files get a header line."""
    extra = {"header": "true"} if fmt == "csv" else {}
    df.write.mode("append").format(fmt).options(**_options(fmt), **extra).save(target)


def _options(fmt: str) -> dict[str, str]:
    return TEXT_FORMAT_OPTIONS if fmt in ("json", "csv") else {}


def write_new(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to ``path``; fails when the path already exists."""
    df.write.mode("errorifexists").format(fmt).options(**_options(fmt)).save(path)


def save_artifacts(spark: SparkSession, artifacts: dict[str, DataFrame], target_dir: str) -> dict[str, DataFrame]:
    """Write each artifact to ``<target_dir>/<name>`` as Parquet, refusing existing folders; read them back."""
    root = target_dir.rstrip("/")
    for name, df in artifacts.items():
        write_new(df, f"{root}/{name}")
    return {name: spark.read.schema(df.schema).parquet(f"{root}/{name}") for name, df in artifacts.items()}


def copy_table(
    spark: SparkSession, source: str, sink: str, source_format: str = "parquet", sink_format: str = "json",
    schema: StructType | None = None,
) -> DataFrame:
    """Copy a table between storage formats and read the sink back with the source schema."""
    src = spark.read.format(source_format)
    if schema is not None:
        src = src.schema(schema)
    df = src.options(**_options(source_format)).load(source)
    write_new(df, sink, sink_format)
    return spark.read.schema(df.schema).format(sink_format).options(**_options(sink_format)).load(sink)


def upsert_by_key(target: DataFrame, updates: DataFrame, key: list[str], fields: list[str]) -> DataFrame:
    """Set ``fields`` from ``updates`` on matching keys, add new keys, keep all other fields and rows.

    Keys present on either side appear once; fields not in ``fields`` keep
    the target's value (null for new keys).  The result is a pure function
    of its inputs, so applying the same updates twice gives the same table.
    """
    t = target.withColumn("_in_t", F.lit(True))
    u = updates.select(*key, *[F.col(f).alias(f"_u_{f}") for f in fields]).withColumn("_in_u", F.lit(True))
    joined = t.join(u, key, "full_outer")
    out = []
    for c in target.columns:
        if c in key:
            out.append(F.col(c))
        elif c in fields:
            out.append(F.when(F.col("_in_u").isNotNull(), F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def publish_snapshot(df: DataFrame, table_root: str, version: int | str) -> str:
    """Write ``df`` as snapshot ``version`` of the table at ``table_root``; returns its path."""
    path = f"{table_root.rstrip('/')}/snapshot={version}"
    write_new(df, path)
    return path
