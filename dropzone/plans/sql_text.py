"""SQL statements of the table reports' results, kept beside the jobs.

Each ``sql/<name>.sql`` states in DuckDB SQL, over views named after the
landing tables, what the job of the same name returns.  The test suite runs
both and compares them.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def sql_for(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as fh:
        return fh.read()
