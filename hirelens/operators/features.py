"""Key dictionaries and numeric features.

Dense numbering never funnels a table through one task: keys are range-
partitioned by the wanted order, numbered inside each partition, and
shifted by the sizes of the partitions before them (a table with one row
per partition).  The numbered table is checkpointed so a retried task sees
the same numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.text import TOKEN_PATTERN, words
from hirelens.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def dense_positions(df: DataFrame, order: list[F.Column], pos: str = "_gpos") -> DataFrame:
    """Add ``pos``: 0-based position of each row in ``order`` (a total order), computed distributedly."""
    ordered = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    ordered = cut_lineage(ordered.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))))
    sizes = ordered.groupBy("_part").agg(F.count("*").alias("_size"))
    # One row per partition: small by construction.
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset")
    )
    return ordered.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_offset") + F.col("_local")).alias(pos)
    )


def dense_index(df: DataFrame, group: list[str], order: list[F.Column], idx: str = "idx", start: int = 0) -> DataFrame:
    """Number rows from ``start`` within each ``group`` in ``order`` (ties must be broken by ``order``)."""
    numbered = dense_positions(df, [F.col(g).asc() for g in group] + order)
    if group:
        firsts = numbered.groupBy(*group).agg(F.min("_gpos").alias("_first"))
        numbered = numbered.join(firsts, group).withColumn("_gpos", F.col("_gpos") - F.col("_first")).drop("_first")
    return numbered.withColumn(idx, (F.col("_gpos") + F.lit(start)).cast("int")).drop("_gpos")


def index_keys(events: DataFrame, column: str = "user_id") -> DataFrame:
    """(value, idx, n): distinct non-null values numbered from 0 by falling count, ties by value."""
    base = events.where(F.col(column).isNotNull()).select("seq", F.col(column).cast("string").alias("value"))
    counts = base.groupBy("value").agg(F.countDistinct("seq").alias("n"))
    return dense_index(counts, [], [F.col("n").desc(), F.col("value").asc()]).select("value", "idx", "n")


def id_dictionary(events: DataFrame, facets: tuple[str, ...] = ("user_id", "job_id", "job", "location", "level")) -> DataFrame:
    """(facet, value, idx): the falling-frequency numbering of each facet column."""
    cells = F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value")) for f in facets])
    rows = events.select("seq", F.inline(cells)).where(F.col("value").isNotNull())
    counts = rows.groupBy("facet", "value").agg(F.countDistinct("seq").alias("n"))
    return dense_index(counts, ["facet"], [F.col("n").desc(), F.col("value").asc()]).select("facet", "value", "idx")


def build_vocabulary(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """(vocab, token, idx): sorted vocabularies numbered from 1; 0 is the unknown token."""
    parts = [
        events.select(F.lit("user").alias("vocab"), F.col("user_id").alias("token")),
        catalog.select(F.lit("job").alias("vocab"), F.col("job_id").cast("string").alias("token")),
        catalog.select(F.lit("location").alias("vocab"), F.col("location").alias("token")),
        catalog.select(F.lit("level").alias("vocab"), F.col("level").alias("token")),
        catalog.select(F.lit("category").alias("vocab"), F.col("category").alias("token")),
        catalog.select(F.lit("skill").alias("vocab"), F.explode("skills").alias("token")),
    ]
    tokens = parts[0]
    for p in parts[1:]:
        tokens = tokens.unionByName(p)
    tokens = tokens.where(F.col("token").isNotNull()).distinct()
    return dense_index(tokens, ["vocab"], [F.col("token").asc()], start=1).select("vocab", "token", "idx")


def time_buckets(ratings: DataFrame, col: str = "epoch_s", n: int = 1000) -> DataFrame:
    """bucket = 1 + (x - lo) * (n - 1) div (hi - lo): lo in bucket 1, hi in bucket n; 1 when hi = lo."""
    # One aggregate row: the range is read once and used as two constants.
    lo, hi = ratings.agg(F.min(col), F.max(col)).first()
    if lo is None or hi == lo:
        return ratings.withColumn("bucket", F.lit(1).cast("int"))
    bucket = F.lit(1) + F.expr(f"(({col} - {lo}) * {n - 1}) div ({hi - lo})")
    return ratings.withColumn("bucket", bucket.cast("int"))


def standardize(ratings: DataFrame, col: str = "epoch_s", out: str = "z") -> DataFrame:
    """z = (x - mean) / population std, 0 when the std is 0."""
    # One aggregate row: mean and deviation are read once and used as constants.
    mean, std = ratings.agg(F.avg(col), F.stddev_pop(col)).first()
    if mean is None or not std:
        return ratings.withColumn(out, F.lit(0.0))
    return ratings.withColumn(out, (F.col(col) - F.lit(mean)) / F.lit(std))


def vectorize_text(postings: DataFrame, max_tokens: int = 10_000) -> DataFrame:
    """(job_id, pos, token, token_id): lower-cased title tokens and their vocabulary ids.

    The vocabulary is the distinct tokens by falling count, ties ascending,
    numbered from 2 and capped at ``max_tokens``; other tokens get 1 (0 is padding).
    """
    toks = postings.select("job_id", F.posexplode(words(F.lower("title"), TOKEN_PATTERN)).alias("pos", "token"))
    toks = toks.withColumn("pos", (F.col("pos") + 1).cast("int"))
    counts = toks.groupBy("token").agg(F.count("*").alias("n"))
    vocab = dense_index(counts, [], [F.col("n").desc(), F.col("token").asc()], idx="token_id", start=2).where(
        F.col("token_id") < F.lit(max_tokens + 2)
    )
    return toks.join(vocab.select("token", "token_id"), "token", "left").select(
        "job_id", "pos", "token", F.coalesce(F.col("token_id"), F.lit(1)).cast("int").alias("token_id")
    )


def vectorize_skills(postings: DataFrame, catalog: DataFrame) -> DataFrame:
    """(job_id, n_tokens, skill_ids): each posting's skills as numbers over the catalog's skills, in lists of equal length.

    The catalog's distinct skills are numbered from 2 in spelling order; 1 stands
    for others and 0 fills up.  An element that holds commas gives several tokens.
    """
    known = catalog.select(F.explode("skills").alias("token")).where("token != ''").distinct()
    known = dense_index(known, [], [F.col("token").asc()], start=2)
    tokens = F.filter(F.split(F.array_join("skills", ","), ","), lambda t: t != "")
    rows = postings.select("job_id", F.posexplode_outer(tokens).alias("pos", "token")).join(known, "token", "left")
    listed = rows.groupBy("job_id").agg(F.array_sort(F.collect_list(
        F.when(F.col("token").isNotNull(), F.struct("pos", F.coalesce("idx", F.lit(1)).alias("idx"))))).alias("ids"))
    listed = cut_lineage(listed.select("job_id", F.size("ids").alias("n_tokens"), F.col("ids.idx").alias("ids")), "skill-ids")
    most = listed.agg(F.max("n_tokens")).first()[0] or 0
    return listed.select("job_id", "n_tokens", F.concat("ids", F.array_repeat(F.lit(0), most - F.col("n_tokens"))).alias("skill_ids"))
