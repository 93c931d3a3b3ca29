"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<query>.sql`` file beside this module reads the stored tables as views
named after them and returns the query's rows; tests compare the Spark job
with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
