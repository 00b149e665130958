"""Reference SQL of the analyses, for DuckDB over the raw source tables.

Each ``<name>.sql`` states what the analysis of the same name returns, with
the source tables registered as views under their own names and the default
parameters inlined (start 2018-07-01, report date 2018-09-30).  They are
written in a different shape from the Spark plans (window deduplication,
calendar range joins, correlated subqueries), so each checks the other.
Shared definitions live in ``common.sql``; a line ``-- @common`` in a query
file is replaced by them.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent


@cache
def reference_sql(name: str) -> str:
    """The complete reference SQL of analysis ``name``."""
    body = (_HERE / f"{name}.sql").read_text()
    common = (_HERE / "common.sql").read_text().strip().rstrip(",")
    return body.replace("-- @common", common + ",")


def available() -> list[str]:
    """Names of the analyses that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "common")
