"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, over the input tables registered as views
under their names, exactly what the Spark job of the same name returns. The
tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
