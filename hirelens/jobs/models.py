"""Matrix-factorisation jobs: fit, recommend, evaluate and publish.

Every fit numbers its keys densely, fits MLlib's block-partitioned ALS and
maps results back through the key dictionaries with joins.  Jobs that
"write" put their tables in fresh folders under the session's checkpoint
folder and return what they read back, so the written data is what a
consumer sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.ratings import rating
from hirelens.operators import als as A
from hirelens.operators import events as E
from hirelens.operators import splits as SP
from hirelens.session import cut_lineage, scratch_path
from hirelens.sources import files, tables
from hirelens.sources.published import PublishedTable

# (facet name, event column, k): the four long-term taste models and their list lengths.
TASTE_FACETS = [("job_id", "job_id", 40), ("title", "job", 20), ("location", "location", 4), ("level", "level", 5)]


def _rated_ratings(spark: SparkSession, table_dir: str) -> DataFrame:
    return tables.ratings(spark, table_dir).where(F.col("rating").isNotNull()).select("user_id", "item_id", "rating")


def _rating_model(spark: SparkSession, table_dir: str) -> A.FittedFactors:
    """Rank 10, 5 iterations, regularisation 0.01 on every rated row (repeats are separate examples)."""
    return A.fit_factors(_rated_ratings(spark, table_dir), "user_id", "item_id", rank=10, max_iter=5, reg=0.01)


def _write_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    files.write_new(df, path)
    return spark.read.schema(df.schema).parquet(path)


def fit_rating_factors(spark: SparkSession, table_dir: str) -> DataFrame:
    """(kind, id, factors): the user and item factor tables of the rating model, written and read back."""
    fitted = _rating_model(spark, table_dir)
    out = A.export_factors(fitted).select("kind", F.col("key").cast("bigint").alias("id"), "factors")
    return _write_read(spark, out, "rating-factors")


def recommend_items_for_users(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Top k items per rated user, rated items kept."""
    recs = A.recommend_for_users(_rating_model(spark, table_dir), k)
    return recs.select(F.col("owner").alias("user_id"), "rank", F.col("target").alias("item_id"), "score")


def recommend_users_for_items(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Top k users per rated item."""
    recs = A.recommend_for_items(_rating_model(spark, table_dir), k)
    return recs.select(F.col("owner").alias("item_id"), "rank", F.col("target").alias("user_id"), "score")


def recommend_for_user_subset(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Top k items for the sampled spot-check users only."""
    users = SP.sample_keys(tables.ratings(spark, table_dir), "user_id", 3).select("user_id")
    recs = A.recommend_for_users(_rating_model(spark, table_dir), k, users)
    return recs.select(F.col("owner").alias("user_id"), "rank", F.col("target").alias("item_id"), "score")


def rating_model_holdout_rmse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit on a seeded 80% of the rated rows, write the factors, report RMSE on the rest."""
    train, test = SP.random_split(_rated_ratings(spark, table_dir), (0.8, 0.2), 42)
    fitted = A.fit_factors(train, "user_id", "item_id", rank=10, max_iter=5, reg=0.01)
    files.write_new(A.export_factors(fitted), scratch_path(spark, "holdout-factors"))
    predicted = A.predict_with_model(fitted, test, "user_id", "item_id")
    return A.rmse(predicted)


def taste_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rated (user, job) events for the long-term taste models, written once and read by every model."""
    ev = tables.interactions(spark, table_dir).where(F.col("user_id").isNotNull() & F.col("job_id").isNotNull())
    rated = E.distinct_events(ev.select("seq", "user_id", "job_id", "job", "location", "level", "behavior")).select(
        "user_id", "job_id", "job", "location", "level", rating("behavior", "als").alias("rating")
    )
    return cut_lineage(rated.where(F.col("rating").isNotNull()))


def facet_taste_training(spark: SparkSession, table_dir: str, published: PublishedTable | None = None) -> DataFrame:
    """Four per-facet models; write their dictionaries and lists; publish one profile document per user.

    ``published`` is the standing table of profiles, keyed by user_id; its other
    fields and users stay as they are.  By default it is a new one.
    """
    profile, dictionaries = A.facet_taste(taste_events(spark, table_dir), TASTE_FACETS)
    profile = cut_lineage(profile)
    files.save_artifacts(spark, {**dictionaries, "facet_recs": profile}, scratch_path(spark, "facet-taste"))
    docs = A.profile_documents(profile, [f for f, _, _ in TASTE_FACETS])
    published = published or PublishedTable(scratch_path(spark, "user-profiles"), docs.schema, ["user_id"])
    published.upsert(docs, [f for f, _, _ in TASTE_FACETS])
    return profile


def long_term_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """The four facet lists of each user present in every model, as one document row per user."""
    profile, _ = A.facet_taste(taste_events(spark, table_dir), TASTE_FACETS)
    return A.profile_documents(profile, [f for f, _, _ in TASTE_FACETS])


def skill_taste_training(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """User-by-skill model over events exploded by skill; write dictionaries and each user's top skills."""
    ev = tables.interactions(spark, table_dir).where(F.col("user_id").isNotNull())
    per_skill = E.distinct_events(ev.select("seq", "user_id", "skills", "behavior")).select(
        "user_id", F.explode("skills").alias("skill"), rating("behavior", "skill").alias("rating")
    )
    per_skill = cut_lineage(per_skill.where(F.col("rating").isNotNull() & F.col("skill").isNotNull()))
    recs, fitted = A.top_values_per_user(per_skill, "skill", k)
    recs = recs.withColumnRenamed("value", "skill")
    back = files.save_artifacts(
        spark, {"skill_dictionary": fitted.items, "user_dictionary": fitted.users, "skill_recs": recs},
        scratch_path(spark, "skill-taste"),
    )
    return back["skill_recs"].select("user_id", "skill", "score", "rank")


def entity_event_recommendations(
    spark: SparkSession, table_dir: str, start: str = "2025-08-01 00:00:00", end: str = "2026-01-01 00:00:00",
    k: int = 10,
) -> DataFrame:
    """Rate entity events in a UTC window and recommend k targets per entity."""
    window = files.load_event_window(tables.entity_log(spark, table_dir), start, end)
    rated = window.where(F.col("entity_id").isNotNull() & F.col("target_entity_id").isNotNull()).select(
        F.col("entity_id").alias("user_id"), "target_entity_id", rating("event", "entity").alias("rating")
    ).where(F.col("rating").isNotNull())
    recs, _ = A.top_values_per_user(rated, "target_entity_id", k)
    return recs.select(
        F.col("user_id").alias("entity_id"), F.col("value").alias("target_entity_id"), "score", "rank"
    )


def publish_content_links(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Per job, the k users the job-by-user model ranks highest, published as one ordered list per job."""
    ev = tables.interactions(spark, table_dir).where(F.col("user_id").isNotNull() & F.col("job_id").isNotNull())
    rated = E.distinct_events(ev.select("seq", "user_id", "job_id", "behavior")).select(
        "user_id", "job_id", rating("behavior", "als").alias("rating")
    ).where(F.col("rating").isNotNull())
    fitted = A.fit_factors(rated, "user_id", "job_id", rank=5, max_iter=5, reg=0.01)
    recs = A.recommend_for_items(fitted, k)
    lists = recs.groupBy(F.col("owner").cast("bigint").alias("job_id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("target").alias("user_id")))).alias("_l")
    ).select("job_id", F.transform("_l", lambda e: e["user_id"]).alias("user_ids"))
    return _write_read(spark, lists, "content-links")
