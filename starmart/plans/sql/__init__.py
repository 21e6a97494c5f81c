"""Expected-result SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file reads the source tables as views named
``src_<table>`` and returns the same rows as the job of that name.  The test
suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the jobs that have an expected-result SQL file."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def expected_sql(name: str) -> str:
    """The expected-result SQL of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()
