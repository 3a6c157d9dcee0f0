"""Reference SQL kept beside the jobs.

Each ``<name>.sql`` file next to a job states in plain SQL (DuckDB dialect)
what that job returns, reading the landed tables under their own names. The
test suite runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

_PLANS = Path(__file__).resolve().parent


def reference_sql(domain: str, name: str) -> str:
    """The text of ``plans/<domain>/<name>.sql``."""
    return (_PLANS / domain / f"{name}.sql").read_text(encoding="utf-8")
