"""Reference SQL of the jobs, for cross-checking them on another engine.

Each ``sql/<job>.sql`` file states, in plain SQL over the input tables
registered as views under their own names, what the job of the same name
returns.  The files are written for DuckDB.
"""

from __future__ import annotations

from importlib import resources


def reference_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
