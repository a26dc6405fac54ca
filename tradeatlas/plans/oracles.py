"""DuckDB statements of what each query returns, for the queries SQL can state exactly.

Each file in ``sql/`` is named for the query it states and reads the input
tables as views under their own names.  Tests compare the Spark jobs with
these statements on small inputs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
