"""Point-in-time aggregations over the days before an ``as_of`` date."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accountlens.functions.numbers import zero_if_null
from accountlens.operators.bloom import BLOCK_BITS, might_match
from accountlens.operators.unions import union_all

PERIODS_PER_LOOK_BACK = 2
# Each snapshot adds one Bloom filter key per period that its lookback window overlaps. At 32 keys
# per block, the false positive rate reaches about 50%.
MAX_FILTERED_MOMENTS = 32 * 2**BLOCK_BITS // (PERIODS_PER_LOOK_BACK + 1)


def totals_before(
    moments: DataFrame, daily: DataFrame, keys: Sequence[str], days: int | None = None
) -> DataFrame:
    """Sum ``daily`` over all earlier days for each distinct key and ``as_of`` in ``moments``.

    ``daily`` has one or a few rows per key and ``day``, and all its other columns are summed. If
    given, ``days`` limits the lookback window to that many days before ``as_of``. Empty sums are 0.

    Snapshots and daily rows are unioned and summed with a window function instead of a range join.
    This avoids row explosion: even a hot key has only its daily rows and one snapshot per day.
    """
    snapshots = (
        moments.select(*keys, "as_of").distinct().withColumn("day", F.col("as_of"))
    )
    timeline = union_all([snapshots, daily.where(F.col("day").isNotNull())])
    window = Window.partitionBy(*keys).orderBy("day")

    def lookback_sum(name: str) -> Column:
        def cumulative_sum(offset: int) -> Column:
            frame = window.rangeBetween(Window.unboundedPreceding, offset)
            return zero_if_null(F.sum(name).over(frame))

        return (
            cumulative_sum(-1)
            if days is None
            else cumulative_sum(-1) - cumulative_sum(-1 - days)
        ).alias(name)

    totals = [
        lookback_sum(name) for name in daily.columns if name not in (*keys, "day")
    ]
    summed = timeline.withColumn("day", F.unix_date("day")).select(
        *keys, "as_of", *totals
    )
    return summed.where(F.col("as_of").isNotNull())


def prefilter_lookback(
    df: DataFrame, moments: DataFrame, keys: Sequence[str], date_col: str, days: int
) -> DataFrame:
    """Keep the rows dated 1 to ``days`` days before an ``as_of`` of their key, plus false positives.

    Other rows are dropped without a shuffle, using a Bloom filter of the keys and periods covered by
    the lookback windows. They cannot affect :func:`totals_before` with the same ``days``.
    """

    def to_period(date: Column | str) -> Column:
        return F.floor(F.unix_date(date) * PERIODS_PER_LOOK_BACK / days)

    periods = F.sequence(
        to_period(F.date_sub("as_of", days)), to_period(F.date_sub("as_of", 1))
    )
    # Equal keys only produce the same hash if they have the same data type.
    cast_keys = [
        F.col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys
    ]
    lookback_keys = moments.select(*cast_keys, F.explode(periods).alias("_period"))
    with_period = df.withColumn("_period", to_period(date_col))
    return might_match(with_period, lookback_keys, [*keys, "_period"]).drop("_period")
