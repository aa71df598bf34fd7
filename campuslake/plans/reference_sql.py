"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each ``sql/<query>.sql`` file reads the input tables as views named after them
(``stored_financial``, ``hd_extract``, ...).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
