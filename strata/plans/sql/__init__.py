"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file beside this module computes the same rows as the
query of that name, over views named like the Parquet tables. The tests run
both and compare them; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return dict(sorted(out.items()))
