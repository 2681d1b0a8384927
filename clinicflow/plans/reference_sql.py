"""Independent DuckDB formulations of the jobs, used to cross-check results.

Each ``sql/<job>.sql`` states what one job returns, written directly against
the source tables (registered as views under their table names). The shared
``sql/staged_tables.sql`` defines the staged and core tables as common table
expressions; a job's file either starts with ``SELECT`` or adds further
expressions with a leading comma.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
PRELUDE = "staged_tables"


def reference_sql_names() -> list[str]:
    """Jobs that have a reference formulation."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    """Complete DuckDB query for job ``name``."""
    prelude = (SQL_DIR / f"{PRELUDE}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text()
    return f"{prelude}\n{body}"
