"""Explicit-feedback matrix factorisation with MLlib ALS.

Keys of any type are first numbered densely (by falling frequency, see
``features.dense_index``) because ALS needs 32-bit integer ids; results are
mapped back with joins against those dictionaries.  Recommendations are the
exact top-k products of the factors (``vectors.top_k_dot``).  Repeated (user, item)
rows stay separate examples.  ALS itself is block-partitioned by MLlib and
checkpoints its factor lineage in the session's checkpoint folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.features import dense_index
from hirelens.operators.vectors import top_k_dot
from hirelens.session import checkpoint_dir


@dataclass
class FittedFactors:
    """A fitted model with the dictionaries of its user and item keys."""

    model: ALSModel
    users: DataFrame  # (key, idx, n)
    items: DataFrame  # (key, idx, n)


def key_dictionary(keys: DataFrame, key: str) -> DataFrame:
    """(key, idx, n): distinct keys numbered from 0 by falling row count, ties by key."""
    counts = keys.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(F.count("*").alias("n"))
    return dense_index(counts, [], [F.col("n").desc(), F.col("key").asc()]).select("key", "idx", "n")


def fit_factors(
    ratings: DataFrame, user: str, item: str, rating: str = "rating",
    rank: int = 10, max_iter: int = 5, reg: float = 0.01, seed: int = 42,
) -> FittedFactors:
    """Fit explicit ALS on (user, item, rating) rows after numbering both key sets."""
    checkpoint_dir(ratings.sparkSession)
    rows = ratings.where(F.col(user).isNotNull() & F.col(item).isNotNull() & F.col(rating).isNotNull())
    users = key_dictionary(rows.select(user), user)
    items = key_dictionary(rows.select(item), item)
    indexed = (
        rows.join(users.select(F.col("key").alias(user), F.col("idx").alias("_u")), user)
        .join(items.select(F.col("key").alias(item), F.col("idx").alias("_i")), item)
        .select("_u", "_i", F.col(rating).cast("float").alias("_r"))
    )
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg, seed=seed, implicitPrefs=False,
        userCol="_u", itemCol="_i", ratingCol="_r", coldStartStrategy="drop", checkpointInterval=5,
    )
    return FittedFactors(als.fit(indexed), users, items)


def export_factors(fitted: FittedFactors) -> DataFrame:
    """(kind, key, factors): one row per user and per item."""
    u = fitted.model.userFactors.join(fitted.users, F.col("id") == F.col("idx")).select(
        F.lit("user").alias("kind"), "key", F.col("features").cast("array<float>").alias("factors"))
    i = fitted.model.itemFactors.join(fitted.items, F.col("id") == F.col("idx")).select(
        F.lit("item").alias("kind"), "key", F.col("features").cast("array<float>").alias("factors"))
    return u.unionByName(i)


def _recommend(owners: DataFrame, targets: DataFrame, k: int) -> DataFrame:
    """(owner, rank, target, score): the k targets of largest factor product per owner, both as (key, features)."""
    named = targets.withColumnRenamed("key", "target")
    return top_k_dot(owners.withColumnRenamed("key", "owner"), named, k, "owner", "target", vec="features").select(
        "owner", "rank", "target", F.col("raw").cast("float").alias("score"))


def _named(factors: DataFrame, dictionary: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """(key, features) of a model's factor table, of ``keys`` (first column) only where given."""
    if keys is not None:
        dictionary = dictionary.join(keys.select(F.col(keys.columns[0]).alias("key")).distinct(), "key", "left_semi")
    return factors.join(dictionary, F.col("id") == F.col("idx")).select("key", "features")


def recommend_for_users(fitted: FittedFactors, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """(owner, rank, target, score): top k items per user (rated ones kept); ``users`` keys restrict it."""
    return _recommend(_named(fitted.model.userFactors, fitted.users, users), _named(fitted.model.itemFactors, fitted.items), k)


def recommend_for_items(fitted: FittedFactors, k: int = 10, items: DataFrame | None = None) -> DataFrame:
    """(owner, rank, target, score): top k users per item; ``items`` keys (first column) restrict it."""
    return _recommend(_named(fitted.model.itemFactors, fitted.items, items), _named(fitted.model.userFactors, fitted.users), k)


def predict_ratings(user_factors: DataFrame, item_factors: DataFrame, pairs: DataFrame) -> DataFrame:
    """Dot product of the pair's vectors; pairs whose user or item has no vector are dropped.

    ``user_factors`` (user_id, factors), ``item_factors`` (item_id, factors).
    Adds ``prediction`` and, over kept rows with a rating, ``rmse`` on every row.
    """
    u = user_factors.select("user_id", F.col("factors").alias("_uf"))
    i = item_factors.select("item_id", F.col("factors").alias("_if"))
    dot = F.aggregate(
        F.zip_with("_uf", "_if", lambda a, b: a.cast("double") * b.cast("double")), F.lit(0.0), lambda acc, x: acc + x
    )
    scored = pairs.join(u, "user_id").join(i, "item_id").withColumn("prediction", dot).drop("_uf", "_if")
    # One aggregate row: the error over the kept rows is read once and attached as a constant.
    err = scored.where(F.col("rating").isNotNull()).agg(
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("rating"), 2)))).first()[0]
    return scored.withColumn("rmse", F.lit(err).cast("double"))


def rmse(predictions: DataFrame, label: str = "rating", prediction: str = "prediction") -> DataFrame:
    """One row (rmse, n_test) over rows with both values."""
    kept = predictions.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    return kept.agg(
        F.sqrt(F.avg(F.pow(F.col(prediction).cast("double") - F.col(label).cast("double"), 2))).alias("rmse"),
        F.count("*").alias("n_test"),
    )


def predict_with_model(fitted: FittedFactors, rows: DataFrame, user: str, item: str) -> DataFrame:
    """Model predictions for rows whose user and item were seen in training (others dropped)."""
    indexed = (
        rows.join(fitted.users.select(F.col("key").alias(user), F.col("idx").alias("_u")), user)
        .join(fitted.items.select(F.col("key").alias(item), F.col("idx").alias("_i")), item)
    )
    return fitted.model.transform(indexed).drop("_u", "_i")


def ranked(recs: DataFrame, owner: str, target: str) -> DataFrame:
    """Rename the generic owner/target columns."""
    return recs.withColumnRenamed("owner", owner).withColumnRenamed("target", target)


def rank_by_score(df: DataFrame, part: list[str]) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(F.col("score").desc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def _fit_values(rated: DataFrame, value: str, rank: int, max_iter: int, reg: float, user: str = "user_id") -> FittedFactors:
    """Fit ``user`` against ``value`` as text."""
    rows = rated.select(user, F.col(value).cast("string").alias("_value"), "rating")
    return fit_factors(rows, user, "_value", rank=rank, max_iter=max_iter, reg=reg)


def _top_values(fitted: FittedFactors, k: int, users: DataFrame | None = None, user: str = "user_id") -> DataFrame:
    recs = ranked(recommend_for_users(fitted, k, users), user, "value")
    return recs.select(user, "value", F.col("score").cast("double").alias("score"), "rank")


def top_values_per_user(
    rated: DataFrame, value: str, k: int, rank: int = 5, max_iter: int = 5, reg: float = 0.01, user: str = "user_id",
) -> tuple[DataFrame, FittedFactors]:
    """Fit ``user`` against ``value`` and return (user, value, score, rank) for the top ``k`` values per user."""
    fitted = _fit_values(rated, value, rank, max_iter, reg, user)
    return _top_values(fitted, k, user=user), fitted


def facet_taste(
    rated: DataFrame, facets: list[tuple[str, str, int]], rank: int = 5, max_iter: int = 5, reg: float = 0.01,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """One model per facet; rows (user_id, facet, value, score, rank) of users present in every model.

    ``facets`` lists (facet name, column, k).  ``rated`` is fitted once per
    facet, so callers should hand in a materialised table.  Also returns
    each model's key dictionaries, named ``<facet>_users`` / ``<facet>_values``.

    A model has values for each of its users, so the dictionaries tell who is in
    every model before any value is ranked.
    """
    fits = {name: _fit_values(rated, column, rank, max_iter, reg) for name, column, _ in facets}
    shared = reduce(lambda a, b: a.join(b, "key", "left_semi"), [fitted.users.select("key") for fitted in fits.values()])
    rows = reduce(DataFrame.unionByName, [
        _top_values(fits[name], k, shared).withColumn("facet", F.lit(name)) for name, _, k in facets])
    dictionaries = {}
    for name, fitted in fits.items():
        dictionaries |= {f"{name}_users": fitted.users, f"{name}_values": fitted.items}
    return rows.select("user_id", "facet", "value", "score", "rank"), dictionaries


def profile_documents(profile: DataFrame, facets: list[str]) -> DataFrame:
    """One row per user with each facet's ranked (value, score) list, in rank order.

    Lists are re-nested from at most k rows per user and facet, so a row's
    size is bounded by the models' k, not by the user's history.
    """
    entries = F.array_sort(F.collect_list(F.struct("rank", "value", "score")))
    per = profile.groupBy("user_id", "facet").agg(entries.alias("_l"))
    per = per.select("user_id", "facet", F.transform("_l", lambda e: F.struct(e["value"].alias("value"), e["score"].alias("score"))).alias("_l"))
    return per.groupBy("user_id").pivot("facet", facets).agg(F.first("_l"))
