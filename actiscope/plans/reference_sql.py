"""DuckDB SQL stating what a query returns, for checking the Spark jobs.

Each ``sql/<name>.sql`` file reads the store's tables as views under their own
names and returns the rows of the job with the same name.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text of ``sql/<name>.sql``."""
    return resources.files("actiscope.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    folder = resources.files("actiscope.plans").joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
