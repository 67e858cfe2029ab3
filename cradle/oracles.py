"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``plans/sql/<name>.sql`` computes the result of the query of that name over the
source tables registered as views under their own names. A file may use another
file's result as a subquery through a ``{name}`` placeholder; :func:`sql` expands
them. Files that only serve as building blocks are not queries themselves.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans" / "sql"
BUILDING_BLOCKS = {"windowed_log", "windowed_log_300", "latency_breaches", "decoded_responses",
                   "unanswered_requests"}
_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


@cache
def sql(name: str) -> str:
    """The SQL of ``name`` with every placeholder replaced by its subquery."""
    def expand(m: re.Match) -> str:
        return "(\n" + sql(m.group(1)) + "\n)"

    lines = [ln for ln in _text(name).splitlines() if not ln.lstrip().startswith("--")]
    return _PLACEHOLDER.sub(expand, "\n".join(lines)).strip()


def all_sql() -> dict[str, str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql"))
    return {n: sql(n) for n in names if n not in BUILDING_BLOCKS}
