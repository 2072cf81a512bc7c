"""SQL statements of job results, for checking the Spark jobs against another engine.

Each ``sql/<job>.sql`` file states, over the tables as views under their own
names, what the job of that name returns.  The statements are written for DuckDB.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text, for every job that has a statement."""
    folder = resources.files("delaycast.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
