"""Reference SQL (DuckDB dialect) stating what several jobs return, over the
input tables registered as views under their names.  Tests compare the
Spark jobs with these statements."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    """The statement in ``<name>.sql`` beside this module."""
    return (_HERE / f"{name}.sql").read_text()
