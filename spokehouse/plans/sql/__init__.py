"""Reference SQL: what each report returns, stated over the warehouse's layers.

``warehouse_layers.sql`` derives bronze and silver as common table expressions;
each ``<report>.sql`` is the final query over them, or over the gold relations,
which must then exist as views of their own.  The SQL is
plain ANSI-style SQL that DuckDB runs, with the raw extracts registered as
views under their own names.  The test suite compares every report built on
Spark against it.
"""

from __future__ import annotations

import datetime as _dt
import os

from ...session import DEFAULT_AS_OF

_HERE = os.path.dirname(os.path.abspath(__file__))


def _read(name: str) -> str:
    with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
        return fh.read()


def reads_gold(name: str) -> bool:
    """Whether the report's SQL needs the gold relations."""
    return any(relation in _read(f"{name}.sql") for relation in ("dim_customers", "dim_products", "fact_sales"))
