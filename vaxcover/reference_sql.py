"""Reference SQL (DuckDB dialect) that states what some queries return.

Each ``.sql`` file sits beside the module whose query it describes and reads the
input tables as views named after them. Tests run it with DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def load(package: str, name: str) -> str:
    """Text of ``<name>.sql`` in ``package`` (for example ``vaxcover.sources``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
