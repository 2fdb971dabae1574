"""Reference SQL (DuckDB dialect) stating what some reports return.

Each file is named after the report it states, reads the exported tables
registered as views under their own names, and is used to test the Spark
implementation on the same data.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
