"""DuckDB SQL stating the results of the deterministic jobs, one query per job.

Each query reads the landed tables as views named after them.  Tests run these
against the Spark jobs on the same data.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
