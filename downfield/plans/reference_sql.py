"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file is plain SQL (DuckDB dialect) over the tables
registered as views under their own names. The tests run a job and its
reference SQL over the same tables and compare the results.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("downfield.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("downfield.plans").joinpath("sql", f"{name}.sql").read_text()
