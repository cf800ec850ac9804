"""DuckDB reference SQL for the library's queries, read from the ``sql`` folder.

Each file states, over the tables registered as views under their own
names, what one query returns with its default parameters. The tests run
both and compare them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Query name to SQL text, one entry per ``sql/<name>.sql`` file."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
