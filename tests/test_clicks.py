"""Click measures: worked examples, and whole tables against their reference SQL."""

import math

import pytest
from pyspark.sql import functions as F

from hirelens.jobs import clicks as click_jobs
from hirelens.jobs import features as feature_jobs
from hirelens.jobs import search as search_jobs
from hirelens.plans.clicks import feed_click_quality, search_click_quality
from hirelens.reference_sql import reference_sql
from tests.oracle import data_dir, diff


@pytest.mark.parametrize("job", [click_jobs.application_attribution, search_jobs.keyword_suggestions, feature_jobs.vectorize_skills])
def test_matches_reference_sql(spark, job):
    for folder in ("sf0.001", "sf0.01"):
        assert diff(job(spark, data_dir(folder)), reference_sql(job.__name__), data_dir(folder)) is None


def test_search_click_quality(spark):
    """Request 1 has its clicks at places 2 and 3 by text, 1 and 12 after personalisation; request 2 has a miss."""
    scored = [(1, j, j, 0.0) for j in range(1, 13)]
    scored = [(r, j, t, 9.0 if j == 2 else 0.5 if j == 3 else 1.0) for r, j, t, _ in scored] + [(2, 5, 1, 1.0)]
    requests = spark.createDataFrame([(1, "u"), (2, "String"), (3, "u")], "request_id long, username string")
    clicks = spark.createDataFrame([(1, 2), (1, 2), (1, 3), (2, 77), (9, 1), (None, 1), (3, None)], "request_id long, job_id long")
    found = {(r.ranking, r.audience): r for r in search_click_quality(
        spark.createDataFrame(scored, "request_id long, job_id long, text_rank int, score double"), requests, clicks).collect()}
    best = 1 + 1 / math.log2(3)
    text, personal = found["text", "known"], found["personal", "known"]
    assert (text.requests, text.clicks, text.found, text.hit_rate, text.mrr) == (1, 2, 2, 1.0, 0.5)
    assert text.ndcg == pytest.approx((1 / math.log2(3) + 1 / 2) / best)
    assert (personal.found, personal.hit_rate, personal.mrr) == (1, 0.5, 1.0) and personal.ndcg == pytest.approx(1 / best)
    for ranking in ("text", "personal"):
        assert tuple(found[ranking, "anonymous"])[2:] == (1, 1, 0, 0.0, 0.0, 0.0)


def test_feed_click_quality(spark):
    feeds = spark.createDataFrame([("a", 1, 10, "A"), ("a", 2, 11, "B"), ("b", 1, 10, "A")], "user_id string, rank int, job_id long, source string")
    schema = "request_id long, user_id string, job_id long"
    clicks = spark.createDataFrame([(None, "a", 10), (None, "a", 10), (None, "a", 99), (None, "c", 10), (5, "b", 10), (None, None, 1)], schema)
    rows = {(r.source, r["rank"]): (r.shown, r.clicked, r.rate) for r in feed_click_quality(feeds, clicks).collect()}
    assert rows == {("A", 1): (2, 1, 0.5), ("B", 2): (1, 0, 0.0), ("outside", 0): (None, 2, None)}
    assert ("outside", 0) in {(r.source, r["rank"]) for r in feed_click_quality(feeds, clicks.where(F.lit(False))).collect()}
