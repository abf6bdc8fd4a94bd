"""Small hand-built tables pinning the scoring rules."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

CATALOG = [
    (1, "Senior Data Engineer", "Data Engineering", "HCM", "Senior", ["Spark", "Python"], 2500, None, datetime(2025, 9, 1)),
    (2, "Junior Data Analyst", "Data Analytic", "HN", "Junior", ["SQL", "Data Analytic"], 1500, None, datetime(2025, 9, 1)),
    (3, "Senior Java Developer", "Java Backend", "HCM", "Senior", ["Java", "SQL"], 2500, None, datetime(2025, 9, 1)),
    (4, "Middle NLP Engineer", "Machine Learning", "DN", "Middle", ["Python", "Big-data"], 2000, None, datetime(2025, 9, 1)),
]
CATALOG_SCHEMA = ("job_id long, title string, category string, location string, level string, "
                  "skills array<string>, salary int, image string, posted_at timestamp_ntz")
EVENT_SCHEMA = "seq long, ts timestamp_ntz, user_id string, job_id long, behavior string"


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame(CATALOG, CATALOG_SCHEMA)


@pytest.fixture
def events(spark):
    # ts falls as seq rises, so sorting by the wrong column shows up.
    rows = [(1, "u1", 3, "ignore"), (2, "u1", 1, "view"), (3, "u1", 1, "apply"),
            (4, "u2", 1, "view"), (5, "u2", 2, "search"), (6, "u3", 4, "hated")]
    return spark.createDataFrame(
        [(s, datetime(2025, 12, 31 - s), u, j, b) for s, u, j, b in rows], EVENT_SCHEMA
    )


def test_title_group_that_is_no_pattern_counts_as_text(spark):
    from hirelens.operators.recs import content_group_recs

    events = spark.createDataFrame([("u", 1, 1, "x_(dev_1", "view")], "user_id string, seq long, job_id long, job string, behavior string")
    postings = spark.createDataFrame([(1, "x_(dev_1"), (2, "dev"), (3, "a (dev")], "job_id long, title string")
    assert [r.job_id for r in content_group_recs(events, postings).orderBy("rank").collect()] == [1, 3]


def test_title_groups_that_java_refuses_count_as_text(spark):
    from hirelens.operators.recs import content_group_recs

    groups = ["{dev", "a{", "[a", "[a[b]", "a**", "*", "(?P<n>a)", "\\\\", "\\\\Q", "a{3,2}", "(", "a)", "[ab]+c", "a{2}", "d.v", "", "^{2}", "[a&&b]", "a{,3}", "[b-a]", "a+{2}"]
    events = spark.createDataFrame([(f"u{i}", i, 1, f"x_{g}_1", "view") for i, g in enumerate(groups)],
                                   "user_id string, seq long, job_id long, job string, behavior string")
    titles = [(i, f"title {g}") for i, g in enumerate(groups)] + [(100, "abbc"), (101, "aa"), (102, "dev")]
    postings = spark.createDataFrame(titles, "job_id long, title string")
    found = {(r.grp, r.job_id) for r in content_group_recs(events, postings, 1000).collect()}
    assert {("{dev", 0), ("a{", 1), ("[ab]+c", 100), ("a{2}", 101), ("d.v", 102), ("(", 10), ("*", 5)} <= found
