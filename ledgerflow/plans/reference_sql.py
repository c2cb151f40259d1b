"""Reference SQL of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file is DuckDB SQL over the source tables registered as views
under their own names. The tests run it beside the Spark job and compare the two
results as multisets.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text of one job."""
    return resources.files("ledgerflow.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all jobs that have reference SQL."""
    folder = resources.files("ledgerflow.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
