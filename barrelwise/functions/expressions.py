"""Helpers that avoid re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def compute_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns like `withColumns`, but prevent downstream filters from recomputing them.

    Catalyst pushes a predicate through a projection by inlining the projected expression, which
    would parse every value twice. A generator blocks this pushdown, so the columns come from a
    single-row generator. Predicates on the other columns are still pushed down to the scan.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough_columns, F.inline(F.array(computed)))
