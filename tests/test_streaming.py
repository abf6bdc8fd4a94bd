"""Streams equal batch results under any micro-batch split and across a restart."""

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from hirelens.streaming import events as S

SCHEMA = S.INTERACTION_SCHEMA

# Made up for the test: seq 3 is replayed in a later file, a null user and a
# null job are skipped, and "u1" touches job 1 three times.
FILES = [
    [(1, "u1", 1, "view", "HN"), (2, "u2", 2, "apply", "HCM"), (3, "u1", 2, "search", None)],
    [(4, "u1", 1, "apply", "DN"), (5, None, 1, "view", "HN"), (6, "u2", None, "view", "HN")],
    [(3, "u1", 2, "search", None), (7, "u1", 1, "ignore", "HN"), (8, "", 2, "hated", "DN")],
]


def _rows(part):
    return [(s, datetime(2025, 9, 10 - s), u, j, b, f"t{j}", None, loc, "Senior", ["Go"], 1000)
            for s, u, j, b, loc in part]


@pytest.fixture()
def folders(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    return root


def _add_file(spark, src, i):
    spark.createDataFrame(_rows(FILES[i]), SCHEMA).coalesce(1).write.mode("append").parquet(src)


def _run_twice(spark, root, run):
    """Two files in one run (one file per micro-batch), then a restart that sees the third."""
    src = f"{root}/src"
    _add_file(spark, src, 0)
    _add_file(spark, src, 1)
    run(src)
    _add_file(spark, src, 2)
    return run(src)


def _all(spark):
    return spark.createDataFrame([r for i in range(3) for r in _rows(FILES[i])], SCHEMA)


def test_latest_event_per_user(spark, folders):
    table = _run_twice(spark, folders, lambda src: S.latest_event_per_user(
        spark, src, f"{folders}/t", f"{folders}/ck", max_files=1))
    got = {r.user_id: (r.seq, r.n_events) for r in table.current(spark).collect()}
    assert got == {"u1": (7, 4), "u2": (6, 2), "": (8, 1)}


def test_interaction_upsert(spark, folders):
    table = _run_twice(spark, folders, lambda src: S.interaction_upsert(
        spark, src, f"{folders}/t", f"{folders}/ck", max_files=1))
    got = {(r.user_id, r.job_id): (r.first_seq, r.last_seq, r.n_events, r.behavior, r.location)
           for r in table.current(spark).collect()}
    assert got == {("u1", 1): (1, 7, 3, "ignore", "HN"), ("u1", 2): (3, 3, 1, "search", None),
                   ("u2", 2): (2, 2, 1, "apply", "HCM"), ("", 2): (8, 8, 1, "hated", "DN")}


def test_ingest_validates_and_counts_each_post_once(spark, folders):
    # Made-up posted bodies: valid, quoted id, truncated, missing userid, retried copy.
    bodies = [
        (1, '{"userid": "u1", "jobId": 7, "behavior": "VIEW", "skill": " Go, ,SQL ", "time": "2025-09-01T10:00:00"}'),
        (2, '{"userid": "u2", "jobId": "8", "behavior": "like", "salary": "1200"}'),
        (3, '{"userid": "u3", "jobId": 4'),
        (4, '{"jobId": 9, "behavior": "view"}'),
        (1, '{"userid": "u1", "jobId": 7, "behavior": "VIEW", "skill": " Go, ,SQL ", "time": "2025-09-01T10:00:00"}'),
        (5, '{"userid": "", "jobId": 9, "behavior": "view"}'),
        (6, '{"userid": "u6", "jobId": 12.5, "behavior": "view"}'),
    ]
    rows = [(p, datetime(2025, 9, 1), b) for p, b in bodies]
    src = f"{folders}/posts"
    for chunk in (rows[:3], rows[3:]):
        spark.createDataFrame(chunk, S.EVENT_POST_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    S.ingest_event_posts(spark, src, f"{folders}/log", f"{folders}/q", f"{folders}/ck", max_files=1)
    log = {r.post_id: r for r in S.read_log(spark, f"{folders}/log", S.LOG_SCHEMA).collect()}
    assert sorted(log) == [1, 2]
    assert log[1].behavior == "view" and log[1].status == "Viewed" and log[1].skills == ["Go", "SQL"]
    assert log[1].event_time == datetime(2025, 9, 1, 10) and log[2].status == "Disliked" and log[2].salary == 1200
    bad = {r.post_id: r.reason for r in S.read_log(spark, f"{folders}/q", S.QUARANTINE_SCHEMA).collect()}
    assert sorted(bad) == [3, 4, 5, 6]


def test_replayed_batch_is_read_once(spark, folders):
    from hirelens.streaming.runner import SnapshotTable

    table = SnapshotTable(f"{folders}/snap", "k string, v long")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    table.write(rows, 0)
    table.write(rows, 0)  # the same batch written again, as after a restart
    table.merge(1, spark.createDataFrame([("b", 3)], "k string, v long"), ["k"])
    assert sorted(map(tuple, table.current(spark).collect())) == [("a", 1), ("b", 3)]
    assert sorted(map(tuple, table.before(spark, 1).collect())) == [("a", 1), ("b", 2)]


def test_unfinished_attempt_is_ignored(spark, tmp_path):
    from hirelens.streaming.runner import SnapshotTable

    table = SnapshotTable(str(tmp_path / "t"), "k string, v long")
    table.write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long"), 0)
    cut_off = spark.createDataFrame([("a", 1)], "k string, v long")
    cut_off.write.parquet(str(tmp_path / "t" / "batch=0" / "attempt=a0"))
    assert table.current(spark).count() == 2
