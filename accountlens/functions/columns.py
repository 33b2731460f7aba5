"""General helpers for building column expressions."""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def case_when(branches: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs; the first match wins."""
    result = None
    for condition, value in branches:
        result = (
            F.when(condition, value)
            if result is None
            else result.when(condition, value)
        )
    return F.lit(default) if result is None else result.otherwise(default)


def recode(
    column: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Map values using a small lookup; null and unmapped values return ``default``."""
    value = as_column(column)
    return case_when(((value == old, new) for old, new in mapping.items()), default)


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def explode_records(records: Iterable[Mapping[str, Any]]) -> Column:
    """Build a generator expression with one row per record; values are columns or literals.

    Aggregating in wide format and then unpivoting shuffles far less data than unpivoting first.
    """
    structs = [
        F.struct(*(F.lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return F.inline(F.array(*structs))


def explode_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Build a generator expression with one row per label whose condition is true."""
    labels = [F.when(condition, label) for label, condition in conditions.items()]
    return F.explode(F.array_compact(F.array(*labels)))
