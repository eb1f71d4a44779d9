"""DuckDB reference SQL for the jobs whose result SQL can state exactly.

One file per job, named after it, over views named like the tables. The
tests compare each job with its file; approximate and randomised jobs
(sketch estimates, samples, seeded k-means) have none.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text for job ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
