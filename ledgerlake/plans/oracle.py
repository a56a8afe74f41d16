"""DuckDB statements that state what some jobs return.

Each ``sql/<job>.sql`` file computes, over the tables registered as views
under their own names, the rows the job of the same name returns.  The
tests run both and compare them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_statements() -> dict[str, str]:
    """Statement text per job name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
