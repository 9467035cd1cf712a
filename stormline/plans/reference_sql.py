"""DuckDB SQL that states what a job returns, kept beside the jobs as ``sql/*.sql``.

Each statement reads the input tables registered as views under their table
names; the test suite compares the Spark job's rows with it.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_SQL_DIR) if f.endswith(".sql"))


def load(name: str) -> str:
    with open(os.path.join(_SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
