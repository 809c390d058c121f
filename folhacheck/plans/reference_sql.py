"""Plain-SQL statements of what some jobs return, kept beside the jobs.

Each ``sql/<job>.sql`` file computes the job's result over tables registered
under their own names, in portable SQL with the jobs' default parameters. The
test suite runs them on an independent SQL engine and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("folhacheck.plans").joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("folhacheck.plans").joinpath("sql", f"{name}.sql").read_text()
