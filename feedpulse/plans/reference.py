"""Reference SQL (DuckDB dialect) stating what the standard jobs return.

Each ``sql/<name>.sql`` file is an independent statement of one job's result
over the raw tables, used to check the Spark plans.  A file may embed another
as a subquery by writing ``@other_name@``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"@([a-z0-9_]+)@")


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, _seen: tuple = ()) -> str:
    """The statement for ``name`` with its includes expanded."""
    if name in _seen:
        raise ValueError(f"circular include of {name!r}")
    text = (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")
    return _INCLUDE.sub(lambda m: "\n" + reference_sql(m.group(1), _seen + (name,)) + "\n", text)
