"""DuckDB statements that state what a query returns, for checking it.

Each ``sql/<query>.sql`` file reads the stored tables under their own names
(``pet_feed``, ``fact_sales``, ``dim_product``, ...) and returns the same
columns as the query of that name.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statement(name: str) -> str | None:
    path = SQL_DIR / f"{name}.sql"
    return path.read_text() if path.exists() else None


def all_statements() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
