"""Plain SQL statements of what some reports compute, over tables named as stored.

They state the reports' results in a second, independent form; the test
suite runs them in DuckDB over the same Parquet tables and compares.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def statements() -> dict[str, str]:
    """Report name -> SQL text, for every `.sql` file beside this module."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
