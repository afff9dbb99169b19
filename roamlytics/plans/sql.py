"""Plain SQL statements of what some jobs compute, for checking the jobs with another engine.

Each statement lives in ``plans/sql/<job>.sql`` and reads the stored tables as views
named after them (``photos``, ``places``, ``movies``, ``ratings``, ``landed_lines``).
They are written for DuckDB, the simplest single-node formulation, without regard to
scale; the Spark jobs are the scalable implementations.
"""

from __future__ import annotations

from importlib import resources


INCLUDE = "-- include: "


def _text(name: str) -> str:
    return resources.files("roamlytics.plans").joinpath("sql", f"{name}.sql").read_text()


def statement(job: str) -> str:
    """The SQL text stating what ``job`` returns.

    A line ``-- include: NAME`` is replaced by the text of ``NAME.sql``; shared common
    table expressions (such as the visits) live in files whose names start with ``_``.
    """
    lines = []
    for line in _text(job).splitlines():
        lines.append(statement(line[len(INCLUDE):].strip()) if line.startswith(INCLUDE) else line)
    return "\n".join(lines)


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    folder = resources.files("roamlytics.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
