"""Column expression helpers for per-document computation with native Spark array functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer may inline a named column's expression into a lambda, where it is re-evaluated for
    every element. Lambda variables are never inlined.
    """
    return F.transform(F.array(value), body)[0]


def covered_length(spans: Column) -> Column:
    """Count the positions covered by the union of an array of (start, end) spans."""

    def make_state(total: Column, max_end: Column) -> Column:
        return F.struct(
            total.cast("long").alias("total"), max_end.cast("long").alias("reached")
        )

    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reached, span.end)
        return make_state(
            acc.total + max_end - F.greatest(acc.reached, span.start), max_end
        )

    return F.aggregate(
        F.sort_array(spans), make_state(F.lit(0), F.lit(0)), add_span
    ).total


def merge_adjacent_spans(spans: Column) -> Column:
    """Merge adjacent spans in a sorted array of disjoint (start, end) spans."""

    def merge(arr: Column) -> Column:
        run_starts = F.filter(
            arr, lambda span, i: ~F.get(arr, i - 1).end.eqNullSafe(span.start)
        )
        run_ends = F.filter(
            arr, lambda span, i: ~F.get(arr, i + 1).start.eqNullSafe(span.end)
        )
        return F.zip_with(
            run_starts, run_ends, lambda first, last: first.withField("end", last.end)
        )

    return let(spans, merge)
