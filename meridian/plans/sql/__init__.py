"""Reference SQL (DuckDB dialect) stating what each query returns.

One ``NAME.sql`` file per query, written in the shape of the original
reports (chains of anti-joins, per-level self-joins) so that agreement with
the Spark jobs tests the redesign.  Tables are referenced by their names.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return out
