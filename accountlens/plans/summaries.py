"""Pre-aggregated summary tables that roll up to any coarser grain without reading source rows.

Counts are additive. Distinct counts and percentiles are not, so they are stored in mergeable form:
exact ID bitmaps and KLL sketches (Karnin et al., 2016), respectively.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions.numbers import zero_if_null
from accountlens.sources.store import TableStore

# This size keeps the rank error within about 0.15%, regardless of how many sketches are merged.
SKETCH_SIZE = 2048
FIRST_DELIVERY = "first"


@dataclass(frozen=True)
class PartialAggregate:
    """A stored aggregate column, with functions to build it from rows and merge its values."""

    name: str
    build: Callable[[], Column]
    merge: Callable[[str], Column]


@dataclass(frozen=True)
class Metric:
    """A final aggregate, computed from a partial aggregate after merging within each ID bucket."""

    partial: PartialAggregate
    finish: Callable[[str], Column]


def count_of(name: str, column: str = "*") -> Metric:
    """Return a metric that counts rows, or non-null values if ``column`` is given."""
    return Metric(
        PartialAggregate(name, lambda: F.count(column), F.sum),
        lambda col: zero_if_null(F.sum(col)),
    )


def count_distinct_ids() -> Metric:
    """Return a metric for the exact distinct count of non-null ``id_column`` values."""
    bitmap = PartialAggregate(
        "ids", lambda: F.bitmap_construct_agg("id_place"), F.bitmap_or_agg
    )
    return Metric(bitmap, lambda col: zero_if_null(F.sum(F.bitmap_count(col))))


def percentile_of(column: str, percentile: float) -> Metric:
    """Return an approximate percentile metric for an integer column; null if it has no values."""

    def merge(name: str) -> Column:
        sketch = F.kll_merge_agg_bigint(F.col(name).sketch, SKETCH_SIZE)
        return F.struct(F.sum(F.col(name).size).alias("size"), sketch.alias("sketch"))

    def build() -> Column:
        sketch = F.kll_sketch_agg_bigint(column, SKETCH_SIZE)
        return F.struct(F.count(column).alias("size"), sketch.alias("sketch"))

    def finish(name: str) -> Column:
        estimate = F.kll_sketch_get_quantile_bigint(
            merge(name).sketch, F.lit(percentile / 100)
        )
        return F.when(merge(name).size > 0, estimate.cast("double"))

    return Metric(PartialAggregate(f"{column}_sketch", build, merge), finish)


@dataclass(frozen=True)
class SummaryTable:
    """A table of the partial aggregates its metrics need, for each combination of dimensions.

    Each group has one row per non-empty bucket of 32,768 IDs. This bounds bitmap size and handles
    skew: even a group with a third of all rows is built and merged across many tasks.
    """

    name: str
    dimensions: Sequence[str]
    id_column: str
    metrics: Mapping[str, Metric]

    def replace(self, store: TableStore, df: DataFrame) -> None:
        """Aggregate ``df`` and overwrite all stored summaries."""
        store.replace(
            f"{self.name}_schema", self._summarised(df, FIRST_DELIVERY).limit(0)
        )
        store.replace(self.name, self._summarised(df, FIRST_DELIVERY), ["delivery"])

    def add(self, store: TableStore, df: DataFrame, delivery: str) -> None:
        """Add summaries for a new batch. Reusing a ``delivery`` name overwrites that partition."""
        if not store.exists(f"{self.name}_schema"):
            self.replace(store, df.limit(0))
        store.replace_partitions(
            self.name, self._summarised(df, delivery), ["delivery"]
        )

    def query(
        self, store: TableStore, dimensions: Sequence[str], metrics: Sequence[str]
    ) -> DataFrame:
        """Roll up the stored summaries by ``dimensions``, or to a single row if none are given."""
        for requested, available in (
            (dimensions, self.dimensions),
            (metrics, self.metrics),
        ):
            if unknown := sorted(set(requested) - set(available)):
                raise ValueError(
                    f"{self.name} has no {unknown}, only {list(available)}"
                )
        if not metrics:
            raise ValueError("ask for at least one metric")
        summary_df = store.read(self.name, store.read(f"{self.name}_schema").schema)
        merge_exprs = [
            partial.merge(name).alias(name)
            for name, partial in self._partials(metrics).items()
        ]
        selected_metrics = {name: self.metrics[name] for name in metrics}
        final_exprs = [
            metric.finish(metric.partial.name).alias(name)
            for name, metric in selected_metrics.items()
        ]
        by_bucket_df = summary_df.groupBy(*dimensions, "id_range").agg(*merge_exprs)
        return by_bucket_df.groupBy(*dimensions).agg(*final_exprs)

    def _partials(self, metrics: Sequence[str]) -> dict[str, PartialAggregate]:
        return {
            self.metrics[name].partial.name: self.metrics[name].partial
            for name in metrics
        }

    def _summarised(self, df: DataFrame, delivery: str) -> DataFrame:
        partials = self._partials(list(self.metrics))
        return (
            df.withColumn("id_place", F.bitmap_bit_position(self.id_column))
            .groupBy(
                *self.dimensions,
                F.bitmap_bucket_number(self.id_column).alias("id_range"),
            )
            .agg(*(partial.build().alias(name) for name, partial in partials.items()))
            .withColumn("delivery", F.lit(delivery))
        )
