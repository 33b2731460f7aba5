"""Tests for the DataFrame operators against brute-force implementations on skewed data."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from accountlens.functions.signals import SIGNAL_GAUGES
from accountlens.operators.bloom import definite_non_matches, might_match
from accountlens.operators.cooccurrence import shared_holders
from accountlens.operators.hierarchy import find_roots
from accountlens.operators.history import prefilter_lookback, totals_before
from accountlens.operators.joins import join_null_safe, lookup_join, salted_join
from accountlens.operators.merging import sum_by_key, apply_updates, latest_per_key
from accountlens.operators.ranking import (
    number_rows,
    number_rows_per_group,
    top_per_group,
)
from accountlens.operators.telemetry import (
    account_day_partial_totals,
    account_day_totals,
    rolling_means,
    signal_changes,
)
from accountlens.sources.scratch import materialize
from tests.comparing import assert_same_rows, column, physical_plan, settings
from tests.datasets import make_df


@pytest.fixture(autouse=True)
def keep_all_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed_rows(spark):
    """Return a DataFrame where a third of the rows duplicate key 1 and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 1).when(F.col("id") % 3 == 1, F.col("id") % 50)
    return spark.range(0, 6000, numPartitions=24).select(key.alias("key"))


@pytest.fixture
def dimension(spark):
    rows = [(key, f"name {key}") for key in range(40)] + [
        (1, "second name"),
        (None, "nobody"),
    ]
    return make_df(spark, rows, "key bigint, name string")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(skewed_rows, dimension, how):
    salted = salted_join(skewed_rows, dimension, ["key"], how, rows_per_split=100)
    assert_same_rows(
        salted.collect(), skewed_rows.join(dimension, "key", how).collect()
    )


@pytest.mark.parametrize("hot_key", [1, None])
def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed_rows, dimension, hot_key
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = salted_join(skewed_rows, dimension, ["key"], rows_per_split=100)
        key_partitions = joined.select("key", F.spark_partition_id()).collect()
    partition_counts = Counter(
        partition for key, partition in key_partitions if key == hot_key
    )
    assert max(partition_counts.values()) < partition_counts.total() / 2


def test_lookup_join_broadcasts_only_below_threshold(spark, skewed_rows, dimension):
    lookup_df = materialize(dimension)
    assert "SortMergeJoin" not in physical_plan(
        lookup_join(skewed_rows, lookup_df, "key")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        assert "SortMergeJoin" in physical_plan(
            lookup_join(skewed_rows, lookup_df, "key")
        )


def test_lookup_join_splits_skewed_partition_between_aggregations(spark):
    df = spark.range(60_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = (
        spark.range(60_000).groupBy(F.col("id").cast("int").alias("key")).count()
    )
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, overrides):
        totals = (
            lookup_join(df, counts_df, "key")
            .groupBy("key")
            .agg(F.sum("count"), F.max("id"))
        )
        assert min(totals.collect()) == (0, 20_000, 59_997)
        assert "skew=true" in physical_plan(totals)


def test_null_safe_join_matches_null_keys(spark, dimension):
    joined = join_null_safe(
        make_df(spark, [(None,), (99,)], "key bigint"), dimension, ["key"]
    )
    assert_same_rows(joined.collect(), [(None, "nobody"), (99, None)])


def test_row_numbers_are_consecutive_across_partitions(spark):
    ids = random.Random(1).sample(range(-(10**12), 10**12), 500)
    numbered = number_rows(
        make_df(spark, zip(ids), "id bigint"), F.desc("id"), name="n"
    )
    assert column(numbered, "id", by="n") == dict(
        enumerate(sorted(ids, reverse=True), 1)
    )


def test_per_group_row_numbers_are_consecutive_across_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice(["hot", "hot", None, str(i % 20)]), i % 3, i) for i in range(900)
    ]
    group_counts = Counter()
    expected = {}
    for group, _, row_id in sorted(rows, key=lambda row: (-row[1], row[2])):
        group_counts[group] += 1
        expected[row_id] = group_counts[group]
    df = make_df(spark, rows, "team string, score int, id int")
    numbered = number_rows_per_group(df, "team", F.desc("score"), "id", name="n")
    assert column(numbered, "n", by="id") == expected


def test_top_per_group_applies_limit_before_shuffle(skewed_rows):
    top_df = top_per_group(
        skewed_rows.withColumn("score", F.rand(1)), "key", 3, "score"
    )
    assert "row_number(), 3, Partial" in physical_plan(top_df)


def test_find_roots_resolves_long_chains_and_excludes_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 70)]
    other_roots = [(0, None), (100, 100), (101, 100), (200, 999), (201, 200)]
    cycles = [(300, 301), (301, 300), (302, 300), (400, 401), (401, 402), (402, 400)]
    nodes = make_df(spark, chain + other_roots + cycles, "id bigint, parent bigint")
    expected = [(node, 0, node) for node in range(70)]
    expected += [(100, 100, 0), (101, 100, 1), (200, 200, 0), (201, 200, 1)]
    assert_same_rows(find_roots(nodes, "id", "parent").collect(), expected)


def test_cooccurrence_counts_when_items_span_multiple_bitmasks(spark):
    rng = random.Random(3)
    baskets = {
        basket_id: rng.sample(range(150), rng.randint(1, 9)) for basket_id in range(200)
    }
    baskets[999] = list(range(150))
    item_counts = Counter(item for basket in baskets.values() for item in basket)
    pair_counts = Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in baskets.items() for item in basket
    ]
    result = shared_holders(make_df(spark, rows, "who int, what int"), "who", "what")
    expected = [
        (a, b, n, item_counts[a], item_counts[b]) for (a, b), n in pair_counts.items()
    ]
    assert_same_rows(result.collect(), expected)


def test_latest_per_key_does_not_mix_columns_across_versions(spark):
    rows = [("a", 2, None, 5), ("a", 1, 9, 9), ("b", 1, None, 9), ("b", 1, 0, None)]
    versions = make_df(spark, rows, "key string, loaded int, x int, y int")
    latest_df = latest_per_key(versions, ["key"], ["loaded", "x", "y"])
    assert_same_rows(latest_df.collect(), [("a", 2, None, 5), ("b", 1, 0, None)])


def test_apply_updates_does_not_insert_or_drop_rows(spark):
    schema = "id int, value string"
    target_df = make_df(spark, [(1, "old"), (2, "old"), (3, None)], schema)
    updates_df = make_df(spark, [(1, "a"), (1, "b"), (2, None), (4, "stray")], schema)
    merged_df = apply_updates(target_df, updates_df, "id")
    assert_same_rows(merged_df.collect(), [(1, "b"), (2, "old"), (3, None)])


def test_bloom_filter_has_few_false_positives_and_no_false_negatives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100)
    candidates_df = might_match(df, keys_df, ["id"])
    assert (
        candidates_df.where("id % 100 = 0").count() == 1000 > candidates_df.count() - 10
    )
    assert (
        candidates_df.count() + definite_non_matches(df, keys_df, ["id"]).count()
        == 100_000
    )


def test_totals_before_excludes_as_of_date_and_days_outside_window(spark):
    days = spark.range(5).selectExpr(
        "1 AS key", "date_add(DATE '2026-01-01', int(id)) AS day", "id"
    )
    daily = days.selectExpr("key", "day", "shiftleft(1, int(id)) AS amount")
    as_of_df = days.selectExpr("key", "day AS as_of")
    for window, expected in {None: [0, 1, 3, 7, 15], 2: [0, 1, 3, 6, 12]}.items():
        totals = totals_before(
            as_of_df.union(as_of_df), daily, ["key"], window
        ).orderBy("as_of")
        assert [row.amount for row in totals.collect()] == expected


@pytest.mark.parametrize("window", [1, 7, 60])
def test_lookback_prefilter_preserves_totals(spark, window):
    def date_expr(offset: str) -> str:
        return f"date_add(DATE '1969-10-01', int({offset}))"

    daily = spark.range(40 * 400).selectExpr(
        "nullif(id % 40, 0) AS key",
        f"{date_expr('nullif(id div 40, 0)')} AS day",
        "id + 1 AS amount",
    )
    as_of_df = spark.range(31).selectExpr(
        "int(nullif(id, 0)) AS key", f"{date_expr('80 + id')} AS as_of"
    )
    filtered_df = prefilter_lookback(
        daily, as_of_df.union(as_of_df), ["key"], "day", window
    )
    assert 31 * window <= filtered_df.count() <= 31 * 2 * window
    totals = [
        totals_before(as_of_df, df, ["key"], window).collect()
        for df in (filtered_df, daily)
    ]
    assert_same_rows(*totals)
    assert (
        prefilter_lookback(daily, as_of_df.limit(0), ["key"], "day", window).count()
        == 0
    )


def readings(spark, num_rows: int, account_expr: str):
    """Generate telemetry spanning 70 days, with some null dates and gauge values."""
    gauges = [f"nullif(pmod(xxhash64(id, '{g}'), 52), 7) AS {g}" for g in SIGNAL_GAUGES]
    date_expr = (
        "date_add(DATE '2026-01-01', nullif(pmod(hash(id), 70), 0)) AS observation_date"
    )
    return spark.range(num_rows).selectExpr(
        f"{account_expr} AS account_id", date_expr, *gauges
    )


def test_pre_aggregates_only_hot_accounts_and_preserves_signals(spark):
    base_df = readings(spark, 900, "nullif(id % 30, 0)")
    df = base_df.union(base_df.where("account_id < 5")).union(
        readings(spark, 600, "bigint(99)")
    )
    partials = account_day_partial_totals(df)
    totals = account_day_totals(df)
    row_counts = dict(partials.groupBy("account_id").count().collect())
    assert (row_counts[99], row_counts[1], row_counts[5], row_counts.get(None)) == (
        70,
        60,
        30,
        None,
    )
    assert_same_rows(
        sum_by_key(partials, ["account_id", "observation_date"]).collect(),
        totals.collect(),
    )
    changes = [
        signal_changes(rolling_means(daily)).collect() for daily in (partials, totals)
    ]
    assert changes[0]
    assert_same_rows(*changes)


def test_pre_aggregates_all_account_days_when_most_have_many_rows(spark):
    unique_df = readings(spark, 900, "id")
    assert (
        account_day_partial_totals(unique_df.union(unique_df).union(unique_df)).count()
        == 900
    )
    assert account_day_partial_totals(unique_df.limit(0)).count() == 0
