"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is a DuckDB query over the store's tables,
registered as views under their table names. The test suite runs both the
Spark job and the SQL and compares the results as multisets of rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
