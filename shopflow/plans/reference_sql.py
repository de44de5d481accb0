"""Plain SQL statements of what the analytics jobs compute.

Each ``sql/<name>.sql`` states the result of the job of the same name over
the raw tables registered as views under their table names.  They are
written for DuckDB and serve as an independent check of the Spark plans.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
