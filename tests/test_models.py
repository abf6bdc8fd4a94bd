"""Properties of the factorisation operators on small hand-built ratings."""

import math

import pytest
from pyspark.sql import functions as F

from hirelens.operators import als as A

# Made up for the test: two taste clusters, with a repeated (user, item) pair
# and a null rating that must be ignored.
RATINGS = [(u, i, 5.0 if (u < 4) == (i < 13) else 1.0) for u in range(1, 8) for i in range(10, 17) if (u + i) % 3]
RATINGS += [(1, 10, 4.0), (2, 11, None)]


@pytest.fixture(scope="module")
def fitted(spark):
    df = spark.createDataFrame(RATINGS, "user_id long, item_id long, rating float")
    return A.fit_factors(df, "user_id", "item_id", rank=4, max_iter=8, reg=0.01)


def _vectors(fitted):
    rows = A.export_factors(fitted).collect()
    return {(r.kind, r.key): r.factors for r in rows}


def test_every_key_has_one_finite_vector(fitted):
    vecs = _vectors(fitted)
    assert {k for kind, k in vecs if kind == "user"} == set(range(1, 8))
    assert {k for kind, k in vecs if kind == "item"} == set(range(10, 17))
    assert all(len(v) == 4 and all(math.isfinite(x) for x in v) for v in vecs.values())


def test_recommendations_are_dot_products_in_rank_order(fitted):
    vecs = _vectors(fitted)
    recs = A.recommend_for_users(fitted, 3).collect()
    by_user = {}
    for r in recs:
        dot = sum(a * b for a, b in zip(vecs[("user", r.owner)], vecs[("item", r.target)]))
        assert abs(dot - r.score) < 1e-5
        by_user.setdefault(r.owner, []).append((r.rank, r.score, r.target))
    assert len(by_user) == 7
    for rows in by_user.values():
        rows.sort()
        assert [x[0] for x in rows] == [1, 2, 3]
        assert len({x[2] for x in rows}) == 3
        assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))


def test_subset_equals_full_rows(spark, fitted):
    full = {(r.owner, r.rank, r.target) for r in A.recommend_for_users(fitted, 5).collect() if r.owner in (2, 6)}
    users = spark.createDataFrame([(2,), (6,), (99,)], "user_id long")
    sub = {(r.owner, r.rank, r.target) for r in A.recommend_for_users(fitted, 5, users).collect()}
    assert sub == full


def test_items_for_users_and_users_for_items_count(fitted):
    items = A.recommend_for_items(fitted, 4).groupBy("owner").count().collect()
    assert len(items) == 7 and all(r["count"] == 4 for r in items)


def test_predict_drops_unknown_and_reports_rmse(spark):
    uf = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.5, 0.5])], "user_id long, factors array<float>")
    itf = spark.createDataFrame([(10, [2.0, 1.0])], "item_id long, factors array<float>")
    pairs = spark.createDataFrame([(1, 10, 2.0), (2, 10, 2.0), (3, 10, 1.0), (1, 11, 1.0)],
                                  "user_id long, item_id long, rating double")
    got = sorted((r.user_id, r.prediction, r.rmse) for r in A.predict_ratings(uf, itf, pairs).collect())
    assert [g[:2] for g in got] == [(1, 2.0), (2, 1.5)]
    assert all(abs(g[2] - math.sqrt(0.125)) < 1e-12 for g in got)


def test_facet_models_keep_users_present_everywhere(spark):
    rows = [(f"u{u}", j, f"t{j % 3}", "HN" if u != 5 else None, 4.0) for u in range(6) for j in range(8) if (u + j) % 2]
    rated = spark.createDataFrame(rows, "user_id string, job_id long, job string, location string, rating double")
    facets = [("job_id", "job_id", 3), ("title", "job", 2), ("location", "location", 1)]
    prof, dicts = A.facet_taste(rated, facets, rank=2, max_iter=3)
    got = prof.groupBy("user_id").agg(F.countDistinct("facet").alias("f")).collect()
    assert {r.user_id for r in got} == {f"u{u}" for u in range(6)} - {"u5"}
    assert all(r.f == 3 for r in got)
    assert set(dicts) == {"job_id_users", "job_id_values", "title_users", "title_values",
                          "location_users", "location_values"}


def test_facet_models_rank_each_facet_once(spark):
    rated = spark.createDataFrame([(f"u{u}", j, f"t{j}", 4.0) for u in range(4) for j in range(3)], "user_id string, job_id long, job string, rating double")
    profile, _ = A.facet_taste(rated, [("job_id", "job_id", 2), ("title", "job", 2)], rank=2, max_iter=1)
    plan = profile._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("FlatMapCoGroupsInArrow") == 2


def test_item_subset_equals_full_rows(spark, fitted):
    full = {(r.owner, r.rank, r.target) for r in A.recommend_for_items(fitted, 3).collect() if r.owner in (10, 15)}
    items = spark.createDataFrame([(10,), (15,), (99,)], "item_id long")
    assert {(r.owner, r.rank, r.target) for r in A.recommend_for_items(fitted, 3, items).collect()} == full


def test_ratings_csv_round_trip(spark, tmp_path):
    from hirelens.sources import files

    df = spark.createDataFrame([(1, 10, 4.5, 100), (2, 11, None, 200)], files.RATINGS_CSV_SCHEMA)
    files.append_rows(df, str(tmp_path / "r"), "csv")
    files.append_rows(df.limit(1), str(tmp_path / "r"), "csv")
    back = sorted(map(tuple, files.read_ratings_csv(spark, str(tmp_path / "r")).collect()), key=str)
    assert back == sorted([(1, 10, 4.5, 100), (2, 11, None, 200), (1, 10, 4.5, 100)], key=str)
