"""Reference SQL for the jobs whose result can be stated exactly in SQL.

Each ``sql/<name>.sql`` file computes, in DuckDB's dialect over views named
after the tables, the same rows as the job of that name. The files are a test
of the Spark jobs, not a second implementation: the jobs never run them.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in names()}
