"""Jobs: each reads its tables from a data folder and returns the result DataFrame.

Oracle SQL for a job, written for DuckDB over the same tables registered as views under
their names, lives beside the jobs in ``tessera/plans/sql/<job>.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def oracle_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
