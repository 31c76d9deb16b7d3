"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file reads the input tables as views named after them and
returns the job's rows; the test suite compares each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def load(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def load_all() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
