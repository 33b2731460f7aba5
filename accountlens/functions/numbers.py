"""Unrounded ratios and aggregates that handle empty input safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountlens.functions.columns import ColumnOrName, as_column


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if ``denominator`` is zero or null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total`` as a double, or null if ``total`` is zero or null."""
    return safe_divide(as_column(part).cast("double") * 100, total)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over rows that match the condition; return null if none match."""
    return F.sum(F.when(condition, as_column(value)))


def decimal_mean(value: ColumnOrName) -> Column:
    """Average a decimal column as a double; ``avg`` would keep only six decimal places."""
    return safe_divide(F.sum(value), F.count(value))


def percent_of_rows(condition: Column) -> Column:
    """Compute the percentage of all rows that match the condition."""
    return percent(F.count_if(condition), F.count("*"))


def percent_of_non_null(condition: Column) -> Column:
    """Compute the percentage of matching rows, excluding rows where the condition is null."""
    return percent(F.count_if(condition), F.count(condition))
