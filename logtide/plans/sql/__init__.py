"""Reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file computes, over the namespace tables registered as
views under their own names, the same rows as the query of that name. The
tests run them on DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
