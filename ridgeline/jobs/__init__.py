"""Runnable jobs.

Each job is a function ``(spark, source_dir)`` that reads the raw tables of a
source folder (one Parquet table per extract), builds what it needs on Spark
and returns its result as a DataFrame.  Jobs that write tables put them under
a fresh folder inside the session's shared checkpoint folder; library callers
who want a fixed warehouse location use ``ridgeline.plans.refresh`` directly.

Where a job's result can be stated in plain SQL, ``sql/<job>.sql`` holds that
statement over the raw tables; ``reference_sql`` expands its dependencies
into one self-contained query.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_NEEDS = re.compile(r"^--\s*needs:\s*(.+)$", re.MULTILINE)


@cache
def _body(name: str) -> tuple[str, tuple[str, ...]]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    match = _NEEDS.search(text)
    needs = tuple(n.strip() for n in match.group(1).split(",")) if match else ()
    return text.strip().rstrip(";"), needs


def _ordered_needs(name: str, seen: list[str]) -> list[str]:
    for dep in _body(name)[1]:
        if dep not in seen:
            _ordered_needs(dep, seen)
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """Self-contained SQL (DuckDB dialect) stating what job ``name`` returns,
    reading only the raw tables under their own names."""
    deps = _ordered_needs(name, [])
    body = _body(name)[0]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_body(d)[0]}\n)" for d in deps)
    statement = "\n".join(line for line in body.splitlines() if not line.lstrip().startswith("--"))
    if statement.lstrip().upper().startswith("WITH "):
        return f"WITH {ctes},\n{statement.lstrip()[5:]}"
    return f"WITH {ctes}\n{body}"


def reference_sql_names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
