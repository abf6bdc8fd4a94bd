"""Stream plumbing shared by the streaming jobs.

Sources are Parquet folders (or single files) read with a declared schema.
Sinks are keyed tables written as one snapshot per micro-batch under
``<root>/batch=<id>/attempt=<token>``.  A micro-batch replayed after a
restart writes a new, identical attempt and readers take one attempt per
batch, so a batch is never applied twice and nothing written earlier is
replaced; the table at any moment is the snapshot of the newest batch.
"""

from __future__ import annotations

import glob as _glob
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_stream(spark: SparkSession, path: str, schema: str | StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet folder or file.

    The last path component is turned into an equivalent glob (its first
    character as a one-letter class): the file source accepts a pattern
    matching one file or folder, but refuses a bare file as its base path.
    """
    p = path.rstrip("/")
    if not _glob.has_magic(p) and "/" in p:
        head, tail = p.rsplit("/", 1)
        p = f"{head}/[{tail[0]}]{tail[1:]}"
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(p)


def run_available(
    stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append",
) -> None:
    """Process everything available now in micro-batches, then stop; resumes from ``checkpoint``."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def finished_attempts(spark: SparkSession, root: str) -> DataFrame:
    """(batch, attempt): one finished attempt of every batch written under ``root``.

    An attempt is finished once its record exists, which is written last.  A
    batch replayed after a restart writes a second, identical attempt instead
    of replacing the first; any finished one is the batch.
    """
    records = spark.read.schema("attempt string, batch int").parquet(f"{root.rstrip('/')}.finished")
    return records.groupBy("batch").agg(F.min("attempt").alias("attempt"))


def read_attempts(spark: SparkSession, root: str) -> DataFrame:
    """The rows of one finished attempt of every batch; what a cut-off attempt left behind is ignored."""
    return spark.read.parquet(root).join(finished_attempts(spark, root), ["batch", "attempt"], "left_semi")


def write_attempt(df: DataFrame, root: str, batch_id: int) -> None:
    """Write ``df`` as a new attempt of batch ``batch_id`` under ``root``; nothing existing is replaced."""
    root, attempt = root.rstrip("/"), f"a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{root}/batch={batch_id}/attempt={attempt}")
    record = df.sparkSession.createDataFrame([(attempt,)], "attempt string").coalesce(1)
    record.write.mode("errorifexists").parquet(f"{root}.finished/batch={batch_id}/record={attempt}")


class SnapshotTable:
    """A keyed table kept as one Parquet snapshot per micro-batch (``batch=<id>/attempt=<token>``)."""

    def __init__(self, root: str, schema: str | StructType):
        self.root = root.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def path(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"

    def _read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        df = spark.read.parquet(self.path(batch_id))
        first = finished_attempts(spark, self.root).where(F.col("batch") == batch_id).first()["attempt"]
        return df.where(F.col("attempt") == F.lit(first)).select(*self.schema.fieldNames())

    def before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The table as left by the batch before ``batch_id`` (empty before the first)."""
        if batch_id == 0:
            return spark.createDataFrame([], self.schema)
        return self._read(spark, batch_id - 1)

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_attempt(df.select(*self.schema.fieldNames()), self.root, batch_id)

    def merge(self, batch_id: int, updates: DataFrame, key: list[str], touched: DataFrame | None = None) -> None:
        """Replace the rows of updated keys and keep every other row.

        ``touched`` lists the keys to replace, where some may have no rows left.
        """
        prev = self.before(updates.sparkSession, batch_id)
        kept = prev.join((updates if touched is None else touched).select(*key).distinct(), key, "left_anti")
        self.write(kept.unionByName(updates.select(*self.schema.fieldNames())), batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The snapshot of the newest batch."""
        newest = finished_attempts(spark, self.root).agg(F.max("batch")).first()[0]
        if newest is None:
            return spark.createDataFrame([], self.schema)
        return self._read(spark, newest)
