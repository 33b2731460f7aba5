"""An exact edit-distance join on strings that uses blocking keys to avoid a cross join.

Each indexed string is split into segments. With k edits, at most k segments change, and the rest
appear intact in the matching string, shifted by any preceding insertions and deletions (Li et al.,
2011). Each blocking key combines several intact segments, because a single one, such as the common
suffix "Inc", would produce far too many candidate pairs.
"""

from itertools import accumulate, combinations, product
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.operators.bloom import might_match
from accountlens.operators.joins import shuffle_join
from accountlens.operators.partitioning import repartition_by_row_count
from accountlens.sources.scratch import materialize

SEGMENTS_PER_KEY = 3
KEYS_PER_TASK = 1_000_000


class EditPattern(NamedTuple):
    """The indices of the intact segments, the shift of each, and the net change in length."""

    kept: tuple[int, ...]
    moves: tuple[int, ...]
    growth: int


def edit_distance_join(
    probe_df: DataFrame, index_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return all distinct pairs of strings whose ``distance`` is at most ``max_distance``.

    Each input must have a single column, and their names must differ. The metric is Levenshtein
    distance in code points. Nulls never match. Each value generates about 130 keys at distance 2,
    and ten times as many per additional edit. The keys are matched with a shuffle join; only a
    Bloom filter of bounded size is broadcast.
    """
    # Spark exits early and returns -1 when the distance exceeds the threshold.
    distance = F.levenshtein(*probe_df.columns, *index_df.columns, max_distance)
    pairs = candidate_pairs(probe_df, index_df, max_distance).withColumn(
        "distance", distance
    )
    return pairs.where(F.col("distance") >= 0).distinct()


def candidate_pairs(
    probe_df: DataFrame, index_df: DataFrame, max_distance: int
) -> DataFrame:
    """Return one row per pair and shared blocking key, covering all pairs within the distance."""
    if max_distance < 0:
        raise ValueError("the distance cannot be negative")
    patterns = _enumerate_patterns(max_distance)
    unshifted_patterns = [
        pattern for pattern in patterns if not (any(pattern.moves) or pattern.growth)
    ]
    index = materialize(_with_blocking_keys(index_df, unshifted_patterns, max_distance))
    probes = might_match(
        _with_blocking_keys(probe_df, patterns, max_distance), index, ["key"]
    )
    return shuffle_join(probes, index, "key", "inner").drop("key")


def _enumerate_patterns(max_edits: int) -> list[EditPattern]:
    """List every combination of intact segments and shifts possible within ``max_edits`` edits."""
    segments = range(max_edits + SEGMENTS_PER_KEY)
    patterns = set()
    for length_deltas in product(range(-max_edits, max_edits + 1), repeat=max_edits):
        if sum(map(abs, length_deltas)) > max_edits:
            continue
        for edited in combinations(segments, max_edits):
            delta_by_segment = dict(zip(edited, length_deltas))
            shifts = list(
                accumulate(delta_by_segment.get(segment, 0) for segment in segments)
            )
            intact = tuple(segment for segment in segments if segment not in edited)
            patterns.add(
                EditPattern(
                    intact, tuple(shifts[segment] for segment in intact), shifts[-1]
                )
            )
    return sorted(patterns)


def _with_blocking_keys(
    df: DataFrame, patterns: list[EditPattern], max_edits: int
) -> DataFrame:
    """Emit a blocking ``key`` per value and pattern, equal to that of its possible pre-edit strings."""
    (col_name,) = df.columns
    patterns_sql = ", ".join(
        f"struct(array{intact} AS kept, array{shifts} AS moves, {length_delta} AS growth)"
        for intact, shifts, length_delta in patterns
    )
    length = F.length(col_name) - F.col("growth")
    n_segments = max_edits + SEGMENTS_PER_KEY
    segments = []
    for i in range(SEGMENTS_PER_KEY):
        segment_index = F.col("kept")[i]
        start, end = (
            F.floor(bound * length / n_segments)
            for bound in (segment_index, segment_index + 1)
        )
        shifted_start = start + F.col("moves")[i] + 1
        segments.append(
            F.substr(col_name, shifted_start.cast("int"), (end - start).cast("int"))
        )
    values = repartition_by_row_count(
        df.dropna(), [col_name], max(KEYS_PER_TASK // len(patterns), 1)
    ).distinct()
    exploded = values.select(col_name, F.expr(f"inline(array({patterns_sql}))"))
    return exploded.select(col_name, F.xxhash64(length, "kept", *segments).alias("key"))
