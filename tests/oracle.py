"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb

TABLES = [
    "job_catalog", "seeded_jobs", "interactions", "event_posts", "ratings", "rating_lines",
    "entity_log", "search_requests", "synonym_rules", "result_clicks",
]


def data_dir(scale: str = "sf0.01") -> str:
    """``$TEST_DATA_DIR/<scale>``; the variable must be set."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def duck_rows(sql: str, table_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(table_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df, sql: str, table_dir: str, limit: int = 5) -> str | None:
    """None when equal as multisets (floats to 6 places), else a short report."""
    cols, expected = duck_rows(sql, table_dir)
    got_cols = spark_df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return f"columns differ: spark {got_cols} vs sql {cols}"
    got = normalised(spark_df.collect())
    exp = normalised(expected)
    if got == exp:
        return None
    gs, es = set(got), set(exp)
    only_g = [r for r in got if r not in es][:limit]
    only_e = [r for r in exp if r not in gs][:limit]
    return f"rows spark={len(got)} sql={len(exp)}; only spark: {only_g}; only sql: {only_e}"
