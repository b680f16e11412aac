"""Jobs: each subpackage builds one family of result tables from the stored or delivered inputs.

Queries that can be stated in plain SQL keep that statement in a ``.sql`` file beside their code,
named for what it computes; the test suite runs it in DuckDB over the same tables and compares.
"""

from __future__ import annotations

from importlib import resources


def sql_text(package: str, name: str) -> str:
    """The SQL statement ``{name}.sql`` stored beside the code of ``package``."""
    return resources.files(package).joinpath(f"{name}.sql").read_text()
