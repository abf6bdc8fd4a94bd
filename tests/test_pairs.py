"""Co-viewers and job co-occurrence split hot and cold keys yet equal brute-force counts."""

import random
from datetime import datetime

import pytest
from hirelens.operators.recs import co_touch_item_recs

SCHEMA = "seq long, ts timestamp_ntz, user_id string, job_id long, behavior string"


def _events(spark):
    rng = random.Random(3)
    # Made-up log: job 0 is touched by every user (hot), user "u0" touches most jobs (heavy),
    # with repeated events and a null job.
    rows, seq = [], 0
    for u in range(12):
        jobs = {0} | {rng.randrange(1, 15) for _ in range(rng.randint(1, 4))}
        if u == 0:
            jobs |= set(range(1, 12))
        for j in sorted(jobs) + [0]:
            seq += 1
            rows.append((seq, datetime(2025, 9, 1), f"u{u}", j, "view"))
    rows.append((seq + 1, datetime(2025, 9, 1), "u3", None, "view"))
    return spark.createDataFrame(rows, SCHEMA), rows


def _sets(rows):
    by_user = {}
    for _, _, u, j, _ in rows:
        if u is not None and j is not None:
            by_user.setdefault(u, set()).add(j)
    return by_user


@pytest.mark.parametrize("columns", [2048, 2])
def test_co_touch_matches_brute_force(spark, columns):
    events, rows = _events(spark)
    by_user = _sets(rows)
    jobs = sorted({j for js in by_user.values() for j in js})
    got = {(r.job_id, r.rank): (r.similar_job_id, r.shared)
           for r in co_touch_item_recs(events, k=4, heavy_jobs=3, columns=columns).collect()}
    want = {}
    for a in jobs:
        shared = {b: sum(1 for js in by_user.values() if a in js and b in js) for b in jobs}
        ranked = sorted(((s, b) for b, s in shared.items() if s > 0), key=lambda x: (-x[0], x[1]))[:4]
        for i, (s, b) in enumerate(ranked, 1):
            want[(a, i)] = (b, s)
    assert got == want
