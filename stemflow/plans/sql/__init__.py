"""Reference SQL (DuckDB dialect) stating what several queries return.

Each file reads the raw tables as views under their own names. The files are
used as independent checks of the Spark plans, never to run a job.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for a query, by file name without extension."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of every query with reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
