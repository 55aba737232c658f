"""Reference SQL for the jobs whose result can be stated in plain SQL.

Each ``<job>.sql`` file computes the same rows as the job of that name, over
tables registered as views under their table names (DuckDB dialect).  Tests
compare every such job with its statement.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference statement of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
