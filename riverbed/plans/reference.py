"""Reference SQL kept beside the jobs: DuckDB statements that state what a job returns.

Each ``<name>.sql`` file in this package reads the source tables by their names and
computes the same rows as the job it is named for; tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` from this package."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
