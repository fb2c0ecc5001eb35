"""Reference SQL (DuckDB dialect) stating what each job returns.

Each ``<job>.sql`` file beside this module is an independent statement of a
job's result over the input tables, used by the tests to check the Spark
plans. Jobs whose result SQL cannot state (approximate or seeded ones) have
no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Map of job name to its reference SQL."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
