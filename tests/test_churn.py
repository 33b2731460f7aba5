"""End-to-end tests for the churn jobs, from source tables to predictions."""

import shutil
from collections import Counter
from statistics import fmean

import pytest

from accountlens import Tables, TableStore
from accountlens.cli import main
from accountlens.jobs import load_equivalent_sql
from accountlens.ml import churn
from accountlens.ml.churn_features import churn_features_build, churn_features_prepared
from accountlens.ml.encoding import FeatureEncoder
from accountlens.ml.reasons import churn_risk_reasons
from accountlens.ml.registry import FeatureRegistry, ModelRegistry
from accountlens.ml.training import Grid
from tests.comparing import (
    area_under_roc,
    assert_valid_explanations,
    assert_same_rows,
    column,
    run_sql,
)

SINGLE_MODEL_GRID = Grid(trees=[3], learning_rates=[0.2], depths=[3])


@pytest.fixture(scope="module")
def store(spark, sample_dir, tmp_path_factory):
    """Run churn scoring end to end and return the store containing its output."""
    target = tmp_path_factory.mktemp("churn")
    churn.churn_risk_scoring(spark, sample_dir, target)
    return TableStore(spark, target)


def test_prepared_features_match_reference_scaling_and_encoding(
    spark, rough_dir, tmp_path
):
    names, rows = run_sql(rough_dir, load_equivalent_sql(churn_features_build))
    table = dict(zip(names, zip(*rows)))
    expected = {}
    for name in names[2:-1]:
        non_null = [value for value in table[name] if value is not None]
        low, span = min(non_null), (max(non_null) - min(non_null)) or 1
        expected[name] = [
            None if value is None else (value - low) / span for value in table[name]
        ]
    for signal in sorted(set(table["dominant_signal"]))[1:]:
        expected[f"signal_{signal}"] = [
            float(x == signal) for x in table["dominant_signal"]
        ]

    assert_same_rows(
        churn_features_prepared(spark, rough_dir, tmp_path).collect(),
        [
            (account_id, name, value)
            for name, values in expected.items()
            for account_id, value in zip(table["account_id"], values)
        ],
    )
    assert FeatureEncoder.load(str(tmp_path / "churn_encoder")).feature_names() == list(
        expected
    )


def test_scores_separate_declining_accounts(store):
    labels = column(store.read("churn_features"), "target", by="account_id")
    predictions = store.read("churn_predictions").collect()
    outcomes = [(row.churn_risk_score, labels[row.account_id]) for row in predictions]
    holdout = [outcome for outcome, row in zip(outcomes, predictions) if row.held_out]
    assert 0.1 < len(holdout) / len(outcomes) < 0.3
    assert area_under_roc(outcomes) > 0.9
    assert area_under_roc(holdout) > 0.75


def test_every_known_account_with_features_has_consistent_prediction(
    spark, sample_dir, store
):
    matched_df = store.read("churn_features").join(
        Tables.in_folder(spark, sample_dir).accounts, "account_id"
    )
    predictions = store.read("churn_predictions").collect()
    assert len(predictions) == matched_df.count()
    top_features = ModelRegistry(store).top_features("churn", "v1", limit=3).collect()
    for row in predictions:
        assert (row.predicted_pattern == "At Risk") == (row.churn_risk_score > 0.5)
        assert row.top_risk_factors == ", ".join(
            entry.feature for entry in top_features
        )


def test_registered_model_reproduces_scores_and_metrics(store):
    registry = ModelRegistry(store)
    scored_df = registry.load("churn", "v1").score(
        store.read("churn_training_set/v1"), "score"
    )
    rescored = column(scored_df, "score", by="account_id")
    published = column(
        store.read("churn_predictions"), "churn_risk_score", by="account_id"
    )
    assert published.items() <= rescored.items()

    holdout = [(row.score, row.target) for row in scored_df.where("held_out").collect()]
    metrics = registry.metrics("churn", "v1").first()
    assert metrics.tp == sum(score > 0.5 and label == 1 for score, label in holdout)
    assert metrics.fp == sum(score > 0.5 and label == 0 for score, label in holdout)
    assert (
        metrics.tp + metrics.fp + metrics.fn + metrics.tn
        == metrics.test_rows
        == len(holdout)
    )
    assert metrics.auc == pytest.approx(area_under_roc(holdout))
    assert "target" not in FeatureRegistry(store).entries().first().features


def test_cli_lists_registered_model(store, capsys):
    main(["models", "--target", store.folder])
    assert "consumption is declining" in capsys.readouterr().out


def test_registered_model_scores_new_data_without_retraining(
    spark, tiny_dir, store, tmp_path
):
    shutil.copytree(store.path("models"), tmp_path / "models")
    predictions_df = churn.churn_risk_scoring(spark, tiny_dir, tmp_path, use_model="v1")
    factors = store.read("churn_predictions").first().top_risk_factors
    assert predictions_df.first().top_risk_factors == factors
    output_dirs = {path.name for path in tmp_path.iterdir()}
    assert output_dirs == {"models", "churn_features", "churn_predictions"}


def test_model_versions_train_on_dirty_data_and_are_registered(
    spark, rough_dir, tmp_path
):
    options = {"target": tmp_path, "grid": SINGLE_MODEL_GRID}
    metrics = churn.churn_model_evaluation(
        spark, rough_dir, version="a", **options
    ).first()
    assert (metrics.trees, metrics.learning_rate, metrics.max_depth) == (3, 0.2, 3)

    ranking = churn.churn_feature_importance(
        spark, rough_dir, version="b", **options
    ).collect()
    assert [row.rank for row in ranking] == list(range(1, 11))
    assert ranking == sorted(ranking, key=lambda row: (-row.importance, row.feature))
    assert 0 < sum(row.importance for row in ranking) <= 1 + 1e-12
    versions_df = (
        ModelRegistry(TableStore(spark, tmp_path)).entries().select("name", "version")
    )
    assert_same_rows(versions_df.collect(), [("churn", "a"), ("churn", "b")])


def test_large_sample_model_meets_f1_threshold_and_uses_slope_features(
    spark, large_dir, tmp_path
):
    metrics = churn.churn_model_evaluation(spark, large_dir, tmp_path).first()
    assert metrics.test_rows >= 200 and metrics.f1 >= 0.6
    top_features_df = ModelRegistry(TableStore(spark, tmp_path)).top_features(
        churn.CHURN_MODEL.name, "v1", 3
    )
    assert any(row.feature.startswith("slope_") for row in top_features_df.collect())


def test_feature_contributions_sum_to_account_score(spark, sample_dir, store, tmp_path):
    shutil.copytree(store.path("models"), tmp_path / "models")
    rows = churn_risk_reasons(spark, sample_dir, tmp_path, use_model="v1").collect()
    scores = column(
        store.read("churn_predictions"), "churn_risk_score", by="account_id"
    )
    ranked = assert_valid_explanations(
        rows, {(key,): score for key, score in scores.items()}, n_features=21
    )

    features = {row.account_id: row for row in store.read("churn_features").collect()}
    slope_impact = Counter()
    for row in rows:
        value = features[row.account_id][row.feature]
        is_numeric = value is not None and row.feature != "dominant_signal"
        assert row.feature_value == (
            pytest.approx(float(value)) if is_numeric else None
        )
        slope_impact[row.account_id] += row.contribution * row.feature.startswith(
            "slope"
        )
    declining = {key for key in slope_impact if features[key].slope_endpoints < 0}
    assert fmean(map(slope_impact.get, declining)) > fmean(
        map(slope_impact.get, slope_impact.keys() - declining)
    )

    importances = ModelRegistry(store).load("churn", "v1").importances()
    unused_features = {
        feature for feature, importance in importances if importance == 0
    }
    assert all(row.contribution == 0 for row in rows if row.feature in unused_features)
    explained_df = TableStore(spark, tmp_path).read("churn_predictions_explained")
    factors = {
        key: ", ".join(feature_names[:3]) for (key,), feature_names in ranked.items()
    }
    assert column(explained_df, "top_risk_factors", by="account_id") == factors
