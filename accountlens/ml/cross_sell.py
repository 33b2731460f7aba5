"""Train a cross-sell model on won and lost expansion deals and recommend products per account."""

from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.concurrency import run_steps_concurrently
from accountlens.config import DEFAULT_AS_OF
from accountlens.functions import deals
from accountlens.functions.columns import recode
from accountlens.ml.cross_sell_features import (
    ACCOUNT_FEATURES,
    PAIR_FEATURES,
    PAIR_KEYS,
    PairFeatures,
    cross_sell_account_features,
)
from accountlens.ml.pitch import rationale, recommendation_type, describe_factors
from accountlens.ml.registry import (
    DEFAULT_VERSION,
    FeatureRegistry,
    FeatureSet,
    ModelRegistry,
)
from accountlens.ml.splitting import assign_stratified_holdout
from accountlens.ml.training import Classifier, Grid, ModelSpec
from accountlens.operators.accounts import select_accounts, with_known_account
from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import top_per_group
from accountlens.reports.access import open_tables_for_user
from accountlens.sources.scratch import materialize, releases_scratch
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, Tables, open_tables

LABELS = "cross_sell_labels"
TRAINING_SET = "cross_sell_training_set"
INFERENCE_SET = "cross_sell_inference_set"
RECOMMENDATIONS = "cross_sell_recommendations"
SCORES = "cross_sell_scores"
TOP_FEATURES = "cross_sell_top_features"
RECOMMENDATIONS_PER_ACCOUNT = 5

# For a pair that was both won and lost, "both" keeps a row per outcome and "max" labels it as won.
ConflictResolution = Literal["both", "max"]

# Hyperparameter grids: a small default, and a larger one for an occasional full search.
QUICK_GRID = Grid(trees=[15], learning_rates=[0.1], depths=[4, 5])
FULL_GRID = Grid(trees=[100, 200], learning_rates=[0.05, 0.1], depths=[3, 4, 5])

ACCOUNT_FEATURE_SET = FeatureSet(
    name="cross_sell_accounts",
    keys=["account_id"],
    description="Products owned, telemetry, recent cases and latest utilisation.",
)
PAIR_FEATURE_SET = FeatureSet(
    name="cross_sell_pairs",
    keys=PAIR_KEYS,
    description="A product's price, popularity and fit, with the account's features.",
)
_SCORE_COLUMNS = (
    *PAIR_KEYS,
    "confidence_score",
    "prediction_date",
    "family",
    "list_price",
    "owns_same_family",
    "max_utilization",
    "min_months_left",
)
_CATEGORIES = {
    "dominant_signal": "signal",
    "family": "family",
    "line_type": "line_type",
}
CROSS_SELL_MODEL = ModelSpec(
    name="cross_sell",
    comment="Chance that an expansion deal for this account and product is won.",
    keys=PAIR_KEYS,
    numeric=[
        name for name in (*ACCOUNT_FEATURES, *PAIR_FEATURES) if name not in _CATEGORIES
    ],
    categorical=_CATEGORIES,
    tuned_for="f1",
    weight="weight",
    # Account features would dominate the splits and give all of an account's products the same
    # score. Feature subsampling, with enough bins to separate single products, breaks those ties.
    tree_options={"featureSubsetStrategy": "onethird", "maxBins": 64},
)


def expansion_labels(tables: Tables, resolve: ConflictResolution = "both") -> DataFrame:
    """Label account-product pairs from closed expansion deals: ``target`` 1 if won, 0 if lost."""
    if resolve not in ("both", "max"):
        raise ValueError(f"resolve must be 'both' or 'max', not {resolve!r}")
    label = recode("stage", {deals.WON_STAGE: 1, deals.LOST_STAGE: 0})
    closed_deals = tables.opportunities.where(
        deals.is_of_type(deals.EXPANSION)
        & F.col("stage").isin(deals.WON_STAGE, deals.LOST_STAGE)
    ).select("opportunity_id", label.alias("target"))
    lines = lookup_join(
        tables.opportunity_lines, closed_deals, "opportunity_id", "inner"
    )
    pairs = lines.select("account_id", F.col("sku").alias("candidate_sku"), "target")
    if resolve == "max":
        return pairs.dropna().groupBy(*PAIR_KEYS).agg(F.max("target").alias("target"))
    return pairs.dropna().distinct()


def with_won_lines_only(tables: Tables) -> Tables:
    """Filter opportunity lines to won deals, so lost and open deals do not count as ownership."""
    won_ids = tables.opportunities.where(F.col("stage") == deals.WON_STAGE).select(
        "opportunity_id"
    )
    won_lines = lookup_join(tables.opportunity_lines, won_ids, "opportunity_id", "semi")
    return tables.replacing(opportunity_lines=won_lines)


def with_class_weights(labels: DataFrame) -> DataFrame:
    """Add a ``weight`` column that gives the won and lost classes equal total weight."""
    counts = dict(labels.groupBy("target").count().collect())
    weight = F.when(
        F.col("target") == 1, counts.get(0, 0) / counts.get(1, 1)
    ).otherwise(1.0)
    return labels.withColumn("weight", weight)


class CrossSellRun:
    """Steps of the cross-sell job. Each step writes its output to the store and returns it."""

    def __init__(
        self, tables: Tables, store: TableStore, as_of: date, won_only: bool = False
    ):
        self._tables = tables
        self._store = store
        self._as_of = as_of
        input_tables = with_won_lines_only(tables) if won_only else tables
        self._pairs, self._accounts = run_steps_concurrently(
            store.spark,
            lambda: PairFeatures(input_tables),
            lambda: materialize(
                cross_sell_account_features(store.spark, input_tables, as_of=as_of)
            ),
        )

    def build_training_set(
        self, version: str, resolve: ConflictResolution = "both"
    ) -> DataFrame:
        """Build labelled pairs with registered features, a stratified split and class weights."""
        labels = self._store.replace(LABELS, expansion_labels(self._tables, resolve))
        pair_features = self._pairs.chosen(labels, self._accounts)
        registry = FeatureRegistry(self._store)
        split_labels, _ = run_steps_concurrently(
            self._store.spark,
            lambda: assign_stratified_holdout(
                with_class_weights(labels), PAIR_KEYS, "target"
            ),
            lambda: registry.register(PAIR_FEATURE_SET, version, pair_features),
        )
        registry.register(ACCOUNT_FEATURE_SET, version, self._accounts)
        training_set = registry.with_features(split_labels, PAIR_FEATURE_SET, version)
        return self._store.replace(TRAINING_SET, training_set)

    def build_inference_set(self) -> DataFrame:
        """Build all candidate account-product pairs, with the same features as in training."""
        return self._store.replace(
            INFERENCE_SET, self._pairs.candidates(self._accounts)
        )

    def train(
        self, grid: Grid, version: str, resolve: ConflictResolution = "both"
    ) -> Classifier:
        """Build a new training set, then tune, evaluate and register the model."""
        training_set = self.build_training_set(version, resolve)
        return ModelRegistry(self._store).train(
            CROSS_SELL_MODEL, version, training_set, grid
        )

    def score(
        self, classifier: Classifier, candidates: DataFrame, table_name: str
    ) -> DataFrame:
        """Score the full inference set and overwrite the shared scores table ``table_name``."""
        model_input = candidates.withColumn("prediction_date", F.lit(self._as_of))
        factors = describe_factors(classifier.leading_features())
        scored = classifier.score(model_input, "confidence_score").select(
            *_SCORE_COLUMNS, factors
        )
        return self._store.replace(table_name, scored)


def scores_table_name(
    as_of: date, won_only: bool = False, resolve: ConflictResolution = "both"
) -> str:
    """Return the scores table name, which is unique to each combination of date and options."""
    return f"{SCORES}/as_of={as_of}/won_only={won_only}/resolve={resolve}"


def recommend_top_products(
    scores: DataFrame, tables: Tables, limit: int = RECOMMENDATIONS_PER_ACCOUNT
) -> DataFrame:
    """Return the top-scoring products for each account in ``tables``, with a rationale."""
    order_by = [F.desc("confidence_score"), "candidate_sku"]
    ranked = top_per_group(scores, "account_id", limit, *order_by, name="priority_rank")
    names = tables.products.select(F.col("sku").alias("candidate_sku"), "product_name")
    joined = lookup_join(ranked, names, "candidate_sku").join(
        select_accounts(tables), "account_id"
    )
    return joined.withColumn("recommendation_type", recommendation_type()).select(
        "account_id",
        "priority_rank",
        "account_name",
        F.col("candidate_sku").alias("recommended_sku"),
        "recommendation_type",
        "confidence_score",
        rationale().alias("rationale"),
        "prediction_date",
    )


@releases_scratch
def cross_sell_training_set(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    version: str = DEFAULT_VERSION,
    won_only: bool = False,
    resolve: ConflictResolution = "both",
) -> DataFrame:
    """Write the labels and the training set, and return its pairs without the account features.

    20% of each class is ``held_out``, and ``weight`` balances the won and lost classes.
    With ``won_only``, only products from won deals count as owned, rather than all those offered.
    With ``resolve="max"``, a pair that was both won and lost is labelled as won.
    """
    run = CrossSellRun(
        open_tables(spark, source), TableStore(spark, target), as_of, won_only
    )
    feature_columns = [name for name in PAIR_FEATURES if name != "line_type"]
    training_set = run.build_training_set(version, resolve)
    return training_set.select(
        *PAIR_KEYS, "target", *feature_columns, "weight", "held_out"
    )


@releases_scratch
def cross_sell_candidates(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write the inference set, and return its pairs without the account features.

    Candidates are all non-service products an account does not own, including retired products.
    """
    run = CrossSellRun(open_tables(spark, source), TableStore(spark, target), as_of)
    return run.build_inference_set().select(*PAIR_KEYS, *PAIR_FEATURES)


@releases_scratch
def cross_sell_model_evaluation(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    grid: Grid = QUICK_GRID,
    version: str = DEFAULT_VERSION,
    won_only: bool = False,
    resolve: ConflictResolution = "both",
) -> DataFrame:
    """Train and register the cross-sell model, and return its metrics on the holdout set.

    Its ten most important features are written to ``cross_sell_top_features``.
    """
    store = TableStore(spark, target)
    CrossSellRun(open_tables(spark, source), store, as_of, won_only).train(
        grid, version, resolve
    )
    registry = ModelRegistry(store)
    store.replace(TOP_FEATURES, registry.top_features(CROSS_SELL_MODEL.name, version))
    return registry.metrics(CROSS_SELL_MODEL.name, version)


@releases_scratch
def cross_sell_recommendations(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    grid: Grid = QUICK_GRID,
    version: str = DEFAULT_VERSION,
    limit: int = RECOMMENDATIONS_PER_ACCOUNT,
    use_model: str | None = None,
    won_only: bool = False,
    resolve: ConflictResolution = "both",
    user_id: str | None = None,
) -> DataFrame:
    """Run the pipeline and write five products per account to ``cross_sell_recommendations``.

    A new model is trained and registered as ``version``, unless ``use_model`` names a registered
    version to score with. See ``cross_sell_training_set`` for ``won_only`` and ``resolve``.

    The model and stored tables cover all accounts regardless of the caller, and scores are stored
    separately for each date and set of options. ``limit`` and ``user_id`` filter only the returned
    rows. A user-scoped run reuses existing shared scores and never overwrites them.
    """
    tables = open_tables_for_user(spark, source, user_id)
    store = TableStore(spark, target)
    table_name = scores_table_name(as_of, won_only, resolve)
    is_user_scoped = user_id is not None or tables.shared is not tables
    if is_user_scoped and store.is_complete(table_name):
        return recommend_top_products(store.read(table_name), tables, limit)
    run = CrossSellRun(tables.shared, store, as_of, won_only)

    def get_classifier() -> Classifier:
        if use_model:
            return ModelRegistry(store).load(CROSS_SELL_MODEL.name, use_model)
        return run.train(grid, version, resolve)

    scores = run.score(
        *run_steps_concurrently(spark, get_classifier, run.build_inference_set),
        table_name,
    )
    recommendations = store.replace(
        RECOMMENDATIONS, recommend_top_products(scores, tables.shared)
    )
    if limit > RECOMMENDATIONS_PER_ACCOUNT:
        return recommend_top_products(scores, tables, limit)
    return with_known_account(
        recommendations.where(F.col("priority_rank") <= limit), tables
    )
