"""Expected-result SQL (DuckDB dialect) stating the results of the deterministic queries.

Each ``<query>.sql`` file is one statement over the input tables registered as
views under their own names.  The test suite runs these with DuckDB and
compares them with the Spark jobs of the same name.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """{query name: SQL text} for every expected-result SQL file."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
