"""Physical plan tests for pushdown, joins and shuffles, with auto-broadcast off by default."""

from datetime import date

import pytest

from accountlens import Tables
from accountlens.builds.deals import line_items_flat
from accountlens.ml.cross_sell_features import PairFeatures, cross_sell_account_features
from accountlens.reports.alerts import alert_feedback_rates
from accountlens.reports.signals import signal_open_cases
from accountlens.transcripts.captions import transcript_lines_parse
from tests.comparing import assert_same_rows, physical_plan, settings
from tests.datasets import make_df


@pytest.fixture(autouse=True)
def nothing_is_small(spark):
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, overrides):
        yield


def test_signal_open_cases_pushes_down_filters_and_prunes_columns(spark, tiny_dir):
    plan = physical_plan(signal_open_cases(spark, tiny_dir))
    assert "GreaterThanOrEqual(observation_date,2026-05-02)" in plan
    assert "In(status, [In Progress,Open])" in plan
    assert "tenant_id" not in plan and "resolved_at" not in plan


def test_chained_lookups_scan_each_table_once(spark, tiny_dir):
    plan = physical_plan(line_items_flat(Tables.in_folder(spark, tiny_dir)))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (3, 4)


def test_captions_are_parsed_without_a_shuffle(spark, tiny_dir):
    assert "Exchange" not in physical_plan(transcript_lines_parse(spark, tiny_dir))


def test_account_product_pairs_are_never_shuffled(spark, tiny_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        pair_features = PairFeatures(Tables.in_folder(spark, tiny_dir))
        candidates_df = pair_features.candidates(
            cross_sell_account_features(spark, tiny_dir)
        )
    plan = physical_plan(candidates_df)
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert "SortMergeJoin" in plan and "NestedLoopJoin" not in plan
    assert not any("candidate_sku" in shuffle for shuffle in shuffles)


def test_selected_pairs_include_candidate_sku_in_co_purchase_join(spark, make_source):
    owned = [(1, "a"), (1, "b"), (2, "a"), (2, "c")]
    source = make_source(
        opportunity_lines=[{"account_id": key, "sku": sku} for key, sku in owned]
    )
    pairs_df = make_df(
        spark, [(1, "c"), (2, "a"), (3, "a")], "account_id bigint, candidate_sku string"
    )
    pair_features = PairFeatures(Tables.in_folder(spark, source))
    features_df = pair_features.chosen(
        pairs_df, cross_sell_account_features(spark, source)
    )
    joins = [
        line for line in physical_plan(features_df).splitlines() if "Join [via#" in line
    ]
    assert ["candidate_sku" in join for join in joins] == [True]
    scores = features_df.select(
        "account_id", "candidate_sku", "co_purchase_score"
    ).collect()
    assert_same_rows(scores, [(1, "c", 0.5), (2, "a", 1.0), (3, "a", 0.0)])


def test_selected_pairs_are_shuffled_by_account_only(spark, make_source):
    owned = [(1, "a"), (1, "b"), (2, "a")]
    source = make_source(
        opportunity_lines=[{"account_id": key, "sku": sku} for key, sku in owned]
    )
    rows = [(2, "b"), (2, "b"), (1, "unknown"), (1, None), (None, "a")]
    pairs_df = make_df(spark, rows, "account_id bigint, candidate_sku string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        pair_features = PairFeatures(Tables.in_folder(spark, source))
        features_df = pair_features.chosen(
            pairs_df, cross_sell_account_features(spark, source)
        )
    plan = physical_plan(features_df)
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any("candidate_sku" in shuffle for shuffle in shuffles)
    scores = features_df.select(
        "account_id", "candidate_sku", "co_purchase_score"
    ).collect()
    assert_same_rows(
        scores, [(2, "b", 0.5), (1, "unknown", 0.0), (1, None, 0.0), (None, "a", 0.0)]
    )


def test_feedback_rates_shuffle_typical_telemetry_by_account_only(spark, make_source):
    # Account 2 exceeds the threshold in two individual rows, but its daily average does not.
    readings = [
        (1, 30),
        (1, None),
        (2, 26),
        (2, 26),
        (2, 0),
        (None, 30),
        (3, 0),
        (4, None),
    ]
    rows = [
        {
            "account_id": key,
            "waf": waf,
            "observation_date": date(2026, 5, 1 + (key == 4)),
        }
        for key, waf in readings
    ]
    rates_df = alert_feedback_rates(spark, make_source(telemetry_daily=rows))
    shuffles = [
        line for line in physical_plan(rates_df).splitlines() if "Exchange" in line
    ]
    assert shuffles and not any("observation_date" in shuffle for shuffle in shuffles)
    assert rates_df.where("detections > 0").select(
        "signal", "detections"
    ).collect() == [("waf", 1)]
