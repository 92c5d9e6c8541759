"""Jobs: each takes a session and the folder holding the feeds, returns a DataFrame.

``martsync.plans.sql`` holds reference SQL for the jobs whose result plain SQL
can state; tests compare each job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``, over views named after the feeds."""
    return resources.files("martsync.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    d = resources.files("martsync.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in d.iterdir() if p.name.endswith(".sql"))
