"""Brute-force DuckDB statements stating what each job returns.

Each ``<name>.sql`` file beside a job's code is a plain SQL query over the
tables registered as views under their own names.  They are slow on
purpose (no candidate cuts, no distinct-search sharing) and are used to
check the Spark jobs on small tables.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    return sql_files()[name].read_text()
