"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file in this folder is an independent statement of a
job's result over the raw tables, registered as views under their table
names.  The test suite runs both and compares; they are documentation of
the semantics as much as tests.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have expected-result SQL."""
    folder = resources.files(__package__)
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The expected-result SQL of job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    """Every expected-result statement, keyed by job name."""
    return {name: load(name) for name in available()}
