"""Tests for feature encoding, data splitting, tuning and the feature registry on synthetic data."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from accountlens import TableStore
from accountlens.ml import training
from accountlens.ml.encoding import MISSING_VALUE, FeatureEncoder
from accountlens.ml.registry import FeatureRegistry, FeatureSet
from accountlens.ml.splitting import (
    assign_folds,
    assign_holdout,
    assign_stratified_holdout,
)
from accountlens.ml.training import (
    Grid,
    ModelSpec,
    cross_validate,
    evaluate,
    train_classifier,
)
from accountlens.sources.scratch import checkpoint
from tests.comparing import assert_same_rows, column
from tests.datasets import make_df

SPEC = ModelSpec(
    "planted", "", ["id"], ["x", "noise"], {"kind": "kind"}, tuned_for="accuracy"
)
SINGLE_MODEL_GRID = Grid(trees=[2], learning_rates=[0.2], depths=[2])


@pytest.fixture
def examples(spark):
    """Return rows whose target depends on both ``x`` and ``kind``; depth-1 trees cannot fit it."""
    df = spark.range(600).select(
        "id",
        (F.col("id") % 10).alias("x"),
        F.when(F.col("id") % 7 > 0, F.hash("id")).alias("noise"),
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("kind"),
    )
    target = (F.col("x") >= 4) & (F.col("kind") == "b")
    return assign_holdout(df.withColumn("target", target.cast("int")), ["id"])


def test_saved_encoder_clips_out_of_range_values_and_ignores_unseen_categories(
    spark, tmp_path
):
    schema = "id int, size int, flat int, never int, kind string"
    train_df = make_df(spark, [(1, 10, 5, None, "b"), (2, 30, 5, None, "a")], schema)
    encoder = FeatureEncoder.fitted_on(
        train_df, ["size", "flat", "never"], {"kind": "is"}
    )
    encoder.save(str(tmp_path / "encoder"))
    loaded = FeatureEncoder.load(str(tmp_path / "encoder"))

    rows = [(1, 15, 9, 1, "b"), (2, 99, 5, None, "c"), (3, -4, None, 1, None)]
    vectors = column(
        loaded.transform(make_df(spark, rows, schema)), "features", by="id"
    )
    assert loaded.feature_names() == ["size", "flat", "never", "is_b"]
    assert {key: list(vector) for key, vector in vectors.items()} == {
        1: [0.25, 0, 0, 1],
        2: [1, 0, MISSING_VALUE, 0],
        3: [0, MISSING_VALUE, 0, 0],
    }


def test_stratified_split_is_exact_and_independent_of_partitioning(spark):
    df = spark.range(1013).withColumn("target", (F.col("id") % 9 == 0).cast("int"))
    split = assign_stratified_holdout(df, ["id"], "target").collect()
    class_sizes = Counter(row.target for row in split)
    holdout_sizes = Counter(row.target for row in split if row.held_out)
    assert all(
        abs(holdout_sizes[target] - size / 5) < 1
        for target, size in class_sizes.items()
    )
    assert_same_rows(
        assign_stratified_holdout(df.repartition(5), ["id"], "target").collect(), split
    )


def test_cross_validation_selects_depth_that_fits_target(examples):
    classifier = train_classifier(examples, SPEC, Grid([1], [0.2], depths=[1, 2]))
    metrics = evaluate(classifier, examples)
    assert (metrics["max_depth"], metrics["f1"], metrics["auc"]) == (2, 1, 1)
    assert metrics["test_rows"] == examples.where("held_out").count()
    assert classifier.importances()[-1] == ("noise", 0)


def test_truncated_ensemble_scores_match_separate_fits(examples):
    noisy_target = F.when(F.col("id") % 11 == 0, 1 - F.col("target")).otherwise(
        F.col("target")
    )
    encoder = FeatureEncoder.fitted_on(examples, SPEC.numeric, SPEC.categorical)
    vectors = encoder.transform(assign_folds(examples, ["id"], 5, 1000))
    vectors = checkpoint(
        vectors.withColumns({"target": noisy_target, "weight": F.lit(1.0)})
    )
    grid_scores = cross_validate(vectors, SPEC, Grid([1, 6], [0.5], [1]))
    one_tree, six_trees = (
        cross_validate(vectors, SPEC, Grid([n], [0.5], [1])) for n in (1, 6)
    )
    assert grid_scores == one_tree | six_trees
    assert len(set(grid_scores.values())) == 2


def test_parallel_fits_receive_all_training_rows_in_fewer_partitions(
    examples, monkeypatch
):
    fit_inputs, original_fit = [], training._fit_trees

    def fit_spy(df, *args):
        fit_inputs.append((df.rdd.getNumPartitions(), df.count()))
        return original_fit(df, *args)

    monkeypatch.setattr(training, "_fit_trees", fit_spy)
    encoder = FeatureEncoder.fitted_on(examples, SPEC.numeric, SPEC.categorical)
    vectors = encoder.transform(assign_folds(examples, ["id"], 5, 60))
    vectors = checkpoint(vectors.withColumn("weight", F.lit(1.0)))
    cross_validate(vectors, SPEC, Grid([1], [0.5], [1]))
    fold_sizes = Counter(row.fold for row in vectors.collect())
    assert vectors.rdd.getNumPartitions() == 10
    assert sorted(fit_inputs) == sorted((2, 600 - size) for size in fold_sizes.values())


def test_folds_are_non_empty_and_tuning_rejects_too_few_rows(examples):
    small_df = examples.where("id < 5").withColumn("held_out", F.lit(False))
    folds = [row.fold for row in assign_folds(small_df, ["id"], 5, 1000).collect()]
    assert sorted(folds) == [0, 1, 2, 3, 4]
    with pytest.raises(ValueError, match="4 rows cannot fill 5 folds"):
        train_classifier(small_df.where("id < 4"), SPEC, Grid([1], [0.2], [1, 2]))


def test_encodes_high_cardinality_column(spark):
    df = spark.range(1002).withColumn("kind", F.format_string("%04d", "id"))
    encoder = FeatureEncoder.fitted_on(df, ["id"], {"kind": "is"})
    assert list(encoder.transform(df.where("id = 1001")).first().features) == [
        1,
        *[0] * 1000,
        1,
    ]


def test_holdout_rows_do_not_leak_into_training(examples):
    corrupted_df = examples.withColumns(
        {
            name: F.when(F.col("held_out"), bad_value).otherwise(F.col(name))
            for name, bad_value in {
                "target": 1 - F.col("target"),
                "x": 1000,
                "kind": "new",
            }.items()
        }
    ).repartition(3)
    baseline, retrained = (
        train_classifier(df, SPEC, SINGLE_MODEL_GRID) for df in (examples, corrupted_df)
    )
    assert_same_rows(
        baseline.score(examples, "p").collect(),
        retrained.score(examples, "p").collect(),
    )


def test_single_class_yields_zero_precision_and_no_auc(examples):
    negatives = examples.where("target = 0")
    metrics = evaluate(train_classifier(negatives, SPEC, SINGLE_MODEL_GRID), negatives)
    assert (metrics["accuracy"], metrics["precision"], metrics["auc"]) == (1, 0, None)


def test_rejects_empty_training_set(examples):
    with pytest.raises(ValueError, match="no rows"):
        train_classifier(examples.where("held_out"), SPEC, SINGLE_MODEL_GRID)


def test_feature_registry_isolates_versions_and_rejects_label_column(spark, tmp_path):
    registry = FeatureRegistry(TableStore(spark, tmp_path))
    feature_set = FeatureSet("sizes", ["id"], "How large each thing is.")
    for version, size in [("01", 1), ("02", 2), ("01", 3)]:
        registry.register(
            feature_set, version, spark.range(1).withColumn("size", F.lit(size))
        )

    joined = registry.with_features(spark.range(2), feature_set, "01")
    assert_same_rows(joined.collect(), [(0, 3), (1, None)])
    entries = registry.entries().select("version", "features").collect()
    assert_same_rows(entries, [("01", ["size"]), ("02", ["size"])])
    with pytest.raises(ValueError, match="target"):
        registry.register(
            feature_set, "03", spark.range(1).withColumn("target", F.lit(1))
        )


def test_too_many_categories_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr("accountlens.ml.encoding.MAX_CATEGORIES", 3)
    df = spark.range(4).withColumn("kind", F.col("id").cast("string"))
    encoder_at_limit = FeatureEncoder.fitted_on(
        df.where("id < 3"), ["id"], {"kind": "is"}
    )
    assert encoder_at_limit.feature_names() == ["id", "is_1", "is_2"]
    with pytest.raises(ValueError, match="over 3 categories"):
        FeatureEncoder.fitted_on(df, ["id"], {"kind": "is"})
