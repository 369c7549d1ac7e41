"""Reference SQL for DuckDB, stating what some jobs return in a second, independent form.

Each ``.sql`` file beside this module is named after the job it restates and runs over
views named after the input tables (``ticks``, ``pairs``, ...).  The tests compare each
job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


# Shared common table expressions, spliced in where a query names them as ``@part@``:
# ``clean`` (clean ticks and one-minute bars), ``holidays`` and ``session`` (grid, fill,
# session and strict tables).
PARTS = ("clean", "holidays", "session")


def query(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    for part in PARTS:
        marker = f"@{part}@"
        if marker in text:
            text = text.replace(marker, (SQL_DIR / f"_{part}.sql").read_text().strip())
    return text


def all_queries() -> dict[str, str]:
    return {p.stem: query(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
