"""Spark session settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Settings every session running these jobs needs for correct results.  With
# partition-aware unions on, a union of two branches hash-partitioned on the
# same key is treated as partitioned on it; when adaptive execution coalesces
# one branch to fewer partitions, the planner still skips the shuffle a later
# join or aggregate needs and rows of one key meet in different tasks.
REQUIRED_CONF = {"spark.sql.unionOutputPartitioning": "false"}


def apply_required_conf(spark: SparkSession) -> None:
    """Set ``REQUIRED_CONF`` on ``spark`` where it differs."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "hirelens") -> SparkSession:
    """A local session for development runs: AQE on, UI off, UTC, Arrow transfer on."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config(map=REQUIRED_CONF)
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  Only a local-mode
    session without the setting gets a fresh temporary folder.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for this cluster")
        path = tempfile.mkdtemp(prefix="hirelens-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for a job's intermediate tables."""
    import uuid

    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    The table survives executor loss and ends the lineage.  Unlike
    ``DataFrame.checkpoint``, the re-read table claims no output
    partitioning, so the planner never pairs it with another input as if
    both were split the same way when adaptive execution changed the
    number of partitions.

    Shuffle files of the write are removed once it is done, so that a job of
    many stages or rounds doesn't keep them all on disk to its end.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    cleanup = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, cleanup)
    return spark.read.schema(df.schema).parquet(path)
