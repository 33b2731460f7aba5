"""End-to-end tests for the cross-sell jobs, from source tables to recommendation reviews."""

import shutil
from collections import Counter
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from accountlens import Tables, TableStore
from accountlens.cli import main
from accountlens.config import DEFAULT_AS_OF
from accountlens.jobs import load_equivalent_sql
from accountlens.ml import cross_sell, playbook
from accountlens.ml.cross_sell_features import co_purchase_rates
from accountlens.ml.pitch import FEATURE_DESCRIPTIONS
from accountlens.ml.playbook import recommendation_risk_review, top_expansion_leads
from accountlens.ml.reasons import cross_sell_reasons
from accountlens.ml.registry import ModelRegistry
from accountlens.ml.training import Grid
from accountlens.reports.access import filter_visible_rows, filter_visible_tables
from accountlens.transcripts.calls import account_call_history
from accountlens.transcripts.mentions import mention_summaries
from tests.comparing import (
    assert_valid_explanations,
    assert_matches_sql,
    assert_same_rows,
    column,
)


@pytest.fixture(scope="module")
def store(spark, sample_dir, tmp_path_factory):
    """Run the full cross-sell pipeline once and return its output table store."""
    target = tmp_path_factory.mktemp("cross_sell")
    cross_sell.cross_sell_recommendations(spark, sample_dir, target)
    return TableStore(spark, target)


def test_training_set_matches_reference_sql(spark, rough_dir):
    training_df = cross_sell.cross_sell_training_set(spark, rough_dir)
    sql = f"""
        WITH rates AS ({load_equivalent_sql(co_purchase_rates)}),
        owned AS (SELECT DISTINCT account_id, sku FROM opportunity_lines),
        labels AS (
            SELECT DISTINCT l.account_id, sku, (stage = 'Closed Won')::INT AS target
            FROM opportunity_lines l JOIN opportunities USING (opportunity_id)
            WHERE deal_type = 'Expansion' AND stage IN ('Closed Won', 'Closed Lost')
                AND l.account_id IS NOT NULL AND sku IS NOT NULL
        )
        SELECT account_id, sku AS candidate_sku, target, family,
            coalesce(list_price, 0) AS list_price,
            (SELECT count(account_id) FROM owned o WHERE o.sku = l.sku)
                / (SELECT count(DISTINCT account_id) FROM owned) AS popularity,
            if(family IN ('Appliance', 'Cloud', 'Proxy', 'AI')
                AND account_id IN (SELECT account_id FROM accounts), 1, 0) AS owns_same_family,
            coalesce((SELECT avg(co_purchase_rate) FROM owned o JOIN rates r ON owned_sku = o.sku
                WHERE o.account_id = l.account_id AND r.candidate_sku = l.sku), 0)
                AS co_purchase_score,
            if(target = 1, sum(1 - target) OVER () / sum(target) OVER (), 1) AS weight
        FROM labels l LEFT JOIN products USING (sku)
    """
    assert_matches_sql(training_df.drop("held_out"), rough_dir, sql)
    counts = Counter((row.target, row.held_out) for row in training_df.collect())
    for target in (0, 1):
        assert (
            abs(
                counts[target, True]
                - (counts[target, True] + counts[target, False]) / 5
            )
            < 1
        )


def test_model_beats_chance_on_holdout_set(store):
    assert ModelRegistry(store).metrics("cross_sell", "v1").first().auc > 0.65


def test_evaluation_reports_metrics_and_top_features(spark, tiny_dir, tmp_path):
    grid = Grid(trees=[2], learning_rates=[0.1], depths=[3])
    result = cross_sell.cross_sell_model_evaluation(
        spark, tiny_dir, tmp_path, grid=grid
    )
    (metrics,) = result.collect()
    store = TableStore(spark, tmp_path)
    assert metrics.total_rows == store.read("cross_sell_labels").count()
    assert metrics.tp + metrics.fp + metrics.fn + metrics.tn == metrics.test_rows
    assert store.read("cross_sell_top_features").count() == 10


def test_recommendations_are_top_five_candidates_by_score(store):
    classifier = ModelRegistry(store).load("cross_sell", "v1")
    candidates = classifier.score(
        store.read("cross_sell_inference_set"), "score"
    ).collect()
    counts, expected = Counter(), []
    for pair in sorted(candidates, key=lambda pair: (-pair.score, pair.candidate_sku)):
        counts[pair.account_id] += 1
        rec_type = "capacity" if pair.max_utilization > 0.8 else "upsell"
        rec_type = rec_type if pair.owns_same_family else "cross-sell"
        if (rank := counts[pair.account_id]) <= 5:
            expected.append(
                (pair.account_id, rank, pair.candidate_sku, rec_type, pair.score)
            )
    recommendations = store.read("cross_sell_recommendations")
    actual_df = recommendations.drop("account_name", "rationale", "prediction_date")
    assert_same_rows(actual_df.collect(), expected)


def test_scores_vary_across_products_within_account(store):
    scores_df = store.read("cross_sell_recommendations").select(
        "account_id", "confidence_score"
    )
    distinct_score_counts = Counter(
        account_id for account_id, _ in set(scores_df.collect())
    )
    assert fmean(count > 1 for count in distinct_score_counts.values()) > 0.9


def test_registered_model_reproduces_recommendations(
    spark, sample_dir, store, tmp_path
):
    shutil.copytree(store.path("models"), tmp_path / "models")
    rerun_df = cross_sell.cross_sell_recommendations(
        spark, sample_dir, tmp_path, use_model="v1"
    )
    assert_same_rows(
        rerun_df.collect(), store.read("cross_sell_recommendations").collect()
    )
    assert not TableStore(spark, tmp_path).exists("features")


def test_rationale_includes_product_confidence_and_price(spark, sample_dir, store):
    products = {
        row.sku: row for row in Tables.in_folder(spark, sample_dir).products.collect()
    }
    for row in store.read("cross_sell_recommendations").collect():
        product = products[row.recommended_sku]
        assert row.rationale.startswith(f"{product.product_name} ({product.family})")
        assert f" {row.confidence_score:.0%} " in row.rationale
        assert row.rationale.endswith(f"${product.list_price or 0:,.0f}.")
        assert "_" not in row.rationale


def test_risk_review_matches_reference_sql(spark, sample_dir, store):
    sql = f"""
        WITH pitches AS (
            SELECT account_id, count(*) AS recommendation_count,
                max(recommended_sku) FILTER (priority_rank = 1) AS top_sku,
                max(confidence_score) AS top_confidence,
                bool_or(recommendation_type = 'capacity') AS capacity
            FROM '{store.path("cross_sell_recommendations")}/*.parquet' GROUP BY account_id
        ), slopes AS (
            SELECT account_id, regr_slope(endpoints, observation_date - DATE '2026-04-02') AS slope
            FROM telemetry_daily WHERE observation_date >= DATE '2026-04-02'
            GROUP BY account_id HAVING isfinite(slope) AND abs(slope) > 1e-9
        )
        SELECT p.account_id, recommendation_count, top_sku, top_confidence,
            count(case_id) AS recent_cases,
            count(*) FILTER (sub_area = 'Performance') AS performance_cases,
            coalesce(slope, 0) AS endpoints_slope, endpoints_slope < 0 AS is_declining,
            recent_cases > 5 AND top_confidence > 0.5 AS stabilize_first,
            performance_cases > 0 AND capacity AS capacity_confirmed
        FROM pitches p LEFT JOIN slopes USING (account_id)
        LEFT JOIN support_cases c ON c.account_id = p.account_id AND created_at >= DATE '2026-04-02'
        GROUP BY p.account_id, recommendation_count, top_sku, top_confidence, slope, capacity
    """
    assert_matches_sql(
        recommendation_risk_review(spark, sample_dir, store.folder), sample_dir, sql
    )


def test_risk_review_reads_each_score_once(spark, sample_dir, store, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_reads(score):
        read_count.add(1)
        return score

    scores = store.read(cross_sell.scores_table_name(DEFAULT_AS_OF))
    instrumented_df = scores.withColumn(
        "confidence_score", count_reads("confidence_score")
    )
    monkeypatch.setattr(playbook, "_scores", lambda *_: instrumented_df)
    assert recommendation_risk_review(spark, sample_dir, store.folder).collect()
    assert read_count.value == scores.count()


def test_filtered_leads_rank_by_confidence_and_include_latest_call(
    spark, sample_dir, store
):
    kwargs = {"family": "Cloud", "recommendation_type": "upsell", "limit": 25}
    leads = (
        top_expansion_leads(spark, sample_dir, store.folder, **kwargs)
        .orderBy("rank")
        .collect()
    )
    eligible_df = store.read("cross_sell_recommendations").where(
        "recommendation_type = 'upsell' AND recommended_sku LIKE 'CLD-%'"
    )
    scores = sorted(
        (row.confidence_score for row in eligible_df.collect()), reverse=True
    )
    assert [lead.confidence_score for lead in leads] == scores[:25]

    latest_calls_df = account_call_history(spark, sample_dir).where("recency_rank = 1")
    latest_files = column(latest_calls_df, "file_path", by="account_id")
    assert any(lead.latest_call_file for lead in leads)
    assert all(
        lead.latest_call_file == latest_files.get(lead.account_id) for lead in leads
    )


def test_each_user_gets_top_visible_recommendations(spark, sample_dir, store):
    tables = Tables.in_folder(spark, sample_dir)
    leads = playbook.row_level_recommendations(
        spark, sample_dir, store.folder
    ).collect()
    by_role = {
        (user.role_name or " ").split(" ")[0]: user
        for user in tables.sales_users.collect()
    }
    for user_id in (user.user_id for user in by_role.values()):
        visible = filter_visible_rows(
            store.read("cross_sell_recommendations"), tables, user_id
        ).collect()
        ranked = sorted(
            (-row.confidence_score, row.account_id, row.recommended_sku)
            for row in visible
        )
        totals = len(visible), len({row.account_id for row in visible})
        assert sorted(
            (lead.rank, lead.account_id, lead.recommended_sku, *lead[-2:])
            for lead in leads
            if lead.user_id == user_id
        ) == [(rank, *pair, *totals) for rank, (_, *pair) in enumerate(ranked[:10], 1)]


def test_restricted_first_run_neither_leaks_nor_drops_other_accounts(
    spark, tiny_dir, tmp_path
):
    tables = Tables.in_folder(spark, tiny_dir)
    target = str(tmp_path / "shared")
    user_id = tables.accounts.dropna(subset="ae_user_id").first().ae_user_id
    restricted = filter_visible_tables(tables, user_id)

    def account_ids(df):
        return {row.account_id for row in df.collect()}

    own_ids = account_ids(restricted.accounts)
    all_ids = account_ids(tables.accounts)
    assert (
        set()
        < account_ids(top_expansion_leads(spark, restricted, target))
        <= own_ids
        < all_ids
    )
    assert account_ids(playbook.list_recommendations(spark, tables, target)) == all_ids
    assert (
        account_ids(recommendation_risk_review(spark, tables, target, user_id=user_id))
        == own_ids
    )

    io_args = [
        "--source",
        str(tiny_dir),
        "--target",
        target,
        "--output",
        str(tmp_path / "mine"),
    ]
    main(
        [
            "run",
            "list_recommendations",
            *io_args,
            "--user",
            user_id,
            "--set",
            "as_of=2026-08-01",
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "mine"))
    assert account_ids(output_df) == own_ids
    assert {row.prediction_date for row in output_df.collect()} == {date(2026, 8, 1)}


def test_prospect_lists_include_all_eligible_accounts(spark, sample_dir, store):
    classifier = ModelRegistry(store).load("cross_sell", "v1")
    pairs = classifier.score(store.read("cross_sell_inference_set"), "score").collect()
    offers = {}
    for pair in sorted(pairs, key=lambda pair: (-pair.score, pair.candidate_sku)):
        if pair.family == "AI" and pair.ai_count == 0:
            offers.setdefault(("ai", pair.account_id), []).append(pair)
        if pair.owns_same_family and pair.max_utilization > 0.8:
            offers.setdefault(("capacity", pair.account_id), []).append(pair)
    expected = [
        (*key, len(rows), rows[0].candidate_sku, rows[0].score)
        for key, rows in offers.items()
    ]

    actual = playbook.recommendation_account_lists(
        spark, sample_dir, store.folder
    ).collect()
    assert_same_rows([(*row[:2], *row[3:6]) for row in actual], expected)
    ranked = {
        row.account_id
        for row in actual
        if row.list_name == "capacity" and row.priority_rank
    }
    upgrades = playbook.list_recommendations(
        spark, sample_dir, store.folder, recommendation_type="capacity"
    )
    assert len(ranked) > 10 and ranked == {row.account_id for row in upgrades.collect()}


def test_call_evidence_covers_mentioned_candidates(spark, sample_dir, store):
    candidates = {row[:2] for row in store.read("cross_sell_inference_set").collect()}
    recommendations = store.read("cross_sell_recommendations").collect()
    ranks = {
        (row.account_id, row.recommended_sku): row.priority_rank
        for row in recommendations
    }
    mentions = mention_summaries(Tables.in_folder(spark, sample_dir)).collect()
    evidence = playbook.recommendation_call_evidence(
        spark, sample_dir, store.folder
    ).collect()
    assert_same_rows(
        evidence,
        [(*row, ranks.get(row[:2])) for row in mentions if row[:2] in candidates],
    )

    ranked_row = next(row for row in evidence if row.priority_rank)
    passages = playbook.recommendation_passages(
        spark, sample_dir, store.folder, account_id=ranked_row.account_id
    ).collect()
    assert {row.priority_rank for row in passages} == {1, 2, 3, 4, 5}
    assert (
        sum(row.recommended_sku == ranked_row.candidate_sku for row in passages)
        == ranked_row.mentions
    )


def test_training_set_supports_won_only_ownership_and_label_resolution(
    spark, make_source
):
    deals = [("CLD-A", "Closed Won"), ("CLD-A", "Closed Lost"), ("AI-B", "Closed Lost")]
    source = make_source(
        accounts=[{"account_id": 1}],
        products=[{"sku": "CLD-A", "family": "Cloud"}, {"sku": "AI-B", "family": "AI"}],
        opportunities=[
            {"opportunity_id": id_, "deal_type": "Expansion", "stage": stage}
            for id_, (_, stage) in enumerate(deals)
        ],
        opportunity_lines=[
            {"line_id": id_, "opportunity_id": id_, "account_id": 1, "sku": sku}
            for id_, (sku, _) in enumerate(deals)
        ],
    )
    training_df = cross_sell.cross_sell_training_set(
        spark, source, won_only=True, resolve="max"
    )
    actual_df = training_df.select(
        "candidate_sku", "target", "family", "owns_same_family", "popularity"
    )
    assert_same_rows(
        actual_df.collect(), [("CLD-A", 1, "Cloud", 1, 1.0), ("AI-B", 0, "AI", 0, 0.0)]
    )


def test_feature_contributions_sum_to_confidence_score(
    spark, sample_dir, store, tmp_path
):
    shutil.copytree(store.path("models"), tmp_path / "models")
    rows = cross_sell_reasons(spark, sample_dir, tmp_path, use_model="v1").collect()
    offers = store.read("cross_sell_recommendations").collect()
    ranked = assert_valid_explanations(
        rows, {row[:2]: row.confidence_score for row in offers}, n_features=22
    )
    actual = (
        TableStore(spark, tmp_path)
        .read("cross_sell_recommendations_explained")
        .collect()
    )
    expected = {
        key: "; ".join(map(FEATURE_DESCRIPTIONS.get, names[:3]))
        for key, names in ranked.items()
    }
    assert {row[:2]: row.top_reasons for row in actual} == expected


def test_limit_options_and_date_do_not_affect_other_callers(
    spark, tiny_dir, store, tmp_path
):
    shutil.copytree(store.path("models"), tmp_path / "models")

    def run_and_get_ranks(**options):
        recommendations = cross_sell.cross_sell_recommendations(
            spark, tiny_dir, tmp_path, use_model="v1", **options
        )
        return {row.priority_rank for row in recommendations.collect()}

    assert run_and_get_ranks(limit=1) == {1}
    before = playbook.row_level_recommendations(spark, tiny_dir, tmp_path).collect()
    assert all(
        lead.visible_recommendations == 5 * lead.visible_accounts for lead in before
    )
    assert run_and_get_ranks(limit=7, user_id=before[0].user_id) == set(range(1, 8))
    run_and_get_ranks(won_only=True)
    run_and_get_ranks(as_of=date(2026, 3, 1))
    after = playbook.row_level_recommendations(spark, tiny_dir, tmp_path).collect()
    assert_same_rows(after, before)
