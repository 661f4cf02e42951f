"""DuckDB SQL stating the expected result of jobs whose output is fixed by their inputs.

Each ``sql/<job>.sql`` reads the raw tables as views named after them. The SQL is an
independent statement of the same rules, used to check the Spark jobs; it covers the jobs
that do not depend on source row order.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def expected_sql() -> dict[str, str]:
    """Statement per job name. Files named ``_<part>.sql`` are shared CTE fragments, inserted
    where a statement writes ``/*<part>*/``."""
    parts = {p.stem[1:]: p.read_text().strip() for p in SQL_DIR.glob("_*.sql")}
    out = {}
    for path in sorted(SQL_DIR.glob("[!_]*.sql")):
        text = path.read_text()
        # Fragments may use other fragments, so substitute until none is left.
        for _ in range(len(parts) + 1):
            before = text
            for name in sorted(parts):
                text = text.replace(f"/*{name}*/", parts[name])
            if text == before:
                break
        out[path.stem] = text
    return out
