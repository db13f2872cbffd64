"""Reference SQL, in DuckDB's dialect, stating what several jobs return.

Each file computes one job's result from the raw tables (views named ``txns``,
``new_txns`` and ``inbox_lines``); the tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
