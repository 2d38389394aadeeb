"""Batch jobs, one function per query, each taking ``(spark, root)``.

Some queries also have a ``<query>.sql`` file in this folder: a DuckDB
statement over the landed tables (registered as views under their own names)
that states the query's result, used by the tests to check the Spark job.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def sql_statements() -> dict[str, str]:
    """Query name to the DuckDB statement of its result."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
