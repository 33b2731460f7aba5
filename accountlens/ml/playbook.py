"""Reports that help sellers assess cross-sell recommendations before acting on them.

All reports read the shared scores in ``target``, and run the cross-sell job first if none exist
for the as-of date. Results are limited to the accounts in ``source``, or to those visible to
``user_id`` when it is given.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF, QUARTER_DAYS
from accountlens.functions import cases
from accountlens.functions.columns import explode_matching_labels
from accountlens.functions.signals import daily_slope
from accountlens.ml.cross_sell import (
    recommend_top_products,
    cross_sell_recommendations,
    scores_table_name,
)
from accountlens.ml.cross_sell_features import PAIR_KEYS, SERVICE_SKUS
from accountlens.ml.pitch import recommendation_type as type_of_pitch
from accountlens.operators.accounts import (
    owned_skus,
    aggregate_per_account,
    with_known_account,
)
from accountlens.operators.joins import join_summaries, lookup_join
from accountlens.operators.ranking import top_n, top_per_group
from accountlens.operators.telemetry import recent_telemetry
from accountlens.plans.sales import sales_model, with_recommendations
from accountlens.reports.access import (
    account_scopes,
    explode_scopes,
    join_scope_users,
    open_tables_for_user,
)
from accountlens.sources.scratch import materialize
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, Tables, open_tables
from accountlens.transcripts.calls import latest_call_file, with_call_summary
from accountlens.transcripts.mentions import mention_summaries, product_mentions

UNSTABLE_CASE_THRESHOLD = 5
CONFIDENCE_THRESHOLD = 0.5


def recommendation_risk_review(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    user_id: str | None = None,
) -> DataFrame:
    """Check each account's recommendations against its last 90 days of support cases and usage.

    ``is_declining`` flags falling usage, ``stabilize_first`` flags a high-confidence recommendation
    for an account with many cases, and ``capacity_confirmed`` flags a capacity recommendation that
    is supported by performance cases.
    """
    tables = open_tables_for_user(spark, source, user_id)
    ranked = _recommendations(TableStore(spark, target), tables, as_of)
    # Materialize because two aggregations read this, and each would otherwise re-rank all scores.
    recommendations = materialize(ranked.drop("account_name", "rationale"))
    model = with_recommendations(sales_model(tables), recommendations)
    counts = model.query(["account_id"], ["recommendation_count"])
    pitch_stats = aggregate_per_account(
        recommendations,
        F.min_by("recommended_sku", "priority_rank").alias("top_sku"),
        F.min_by("confidence_score", "priority_rank").alias("top_confidence"),
        F.bool_or(F.col("recommendation_type") == "capacity").alias("pitches_capacity"),
    )
    case_stats = aggregate_per_account(
        tables.support_cases.where(cases.created_in_last_days(QUARTER_DAYS, as_of)),
        F.count("*").alias("recent_cases"),
        F.count_if(F.col("sub_area") == "Performance").alias("performance_cases"),
    )
    trend = aggregate_per_account(
        recent_telemetry(tables, QUARTER_DAYS, as_of),
        daily_slope("endpoints").alias("endpoints_slope"),
    )
    is_unstable = F.col("recent_cases") > UNSTABLE_CASE_THRESHOLD
    flags = {
        "is_declining": F.col("endpoints_slope") < 0,
        "stabilize_first": is_unstable
        & (F.col("top_confidence") > CONFIDENCE_THRESHOLD),
        "capacity_confirmed": (F.col("performance_cases") > 0)
        & F.col("pitches_capacity"),
    }
    flagged = (
        join_summaries(counts, pitch_stats, case_stats, trend)
        .fillna(0)
        .withColumns(flags)
    )
    return flagged.drop("pitches_capacity")


def list_recommendations(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    user_id: str | None = None,
    account_id: int | None = None,
    recommendation_type: str | None = None,
    family: str | None = None,
) -> DataFrame:
    """List recommendations with product details, optionally filtered by account, type or family."""
    tables = open_tables_for_user(spark, source, user_id)
    products = tables.products.selectExpr(
        "sku AS recommended_sku", "product_name", "family"
    )
    recommendations = _recommendations(TableStore(spark, target), tables, as_of)
    result = lookup_join(recommendations, products, "recommended_sku")
    filters = {
        "account_id": account_id,
        "recommendation_type": recommendation_type,
        "family": family,
    }
    for column, value in filters.items():
        if value is not None:
            result = result.where(F.col(column) == value)
    return result


def top_expansion_leads(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    user_id: str | None = None,
    account_id: int | None = None,
    recommendation_type: str | None = None,
    family: str | None = None,
    limit: int = 10,
) -> DataFrame:
    """Return the top recommendations by confidence, with product and the account's latest call.

    Results can be filtered by account, recommendation type or product family.
    """
    tables = open_tables_for_user(spark, source, user_id)
    leads = list_recommendations(
        spark,
        tables,
        target,
        as_of=as_of,
        account_id=account_id,
        recommendation_type=recommendation_type,
        family=family,
    )
    return with_call_summary(
        top_n(leads, limit, F.desc("confidence_score"), "account_id", "priority_rank"),
        tables.call_files,
        F.max("call_date").alias("latest_call_date"),
        latest_call_file().alias("latest_call_file"),
    )


def row_level_recommendations(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    limit: int = 10,
) -> DataFrame:
    """Return each sales user's top recommendations by confidence, for accounts they can access.

    Leads are ranked once per access scope, regardless of how many users share it.
    """
    tables = open_tables(spark, source)
    recommendations = _recommendations(TableStore(spark, target), tables, as_of)
    scoped = join_summaries(recommendations, account_scopes(tables)).withColumn(
        "scope", explode_scopes()
    )
    totals = scoped.groupBy("scope").agg(
        F.count("*").alias("visible_recommendations"),
        F.count_if(F.col("priority_rank") == 1).alias("visible_accounts"),
    )
    order_by = [F.desc("confidence_score"), "account_id", "recommended_sku"]
    top_leads = top_per_group(scoped, "scope", limit, *order_by).join(totals, "scope")
    return join_scope_users(top_leads, tables).select(
        "user_id",
        "rank",
        "account_id",
        "account_name",
        "recommended_sku",
        "recommendation_type",
        "confidence_score",
        "prediction_date",
        "visible_recommendations",
        "visible_accounts",
    )


def recommendation_account_lists(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    user_id: str | None = None,
) -> DataFrame:
    """List prospects for a first AI product or a capacity upgrade, with their top-scoring product.

    The lists are built from all scored products, so ``priority_rank`` is null when the top product
    is not among the account's recommendations.
    """
    tables = open_tables_for_user(spark, source, user_id)
    store = TableStore(spark, target)
    ranks = _priority_ranks(store, tables, as_of)
    list_conditions = {
        "ai": (F.col("family") == "AI") & (F.col("owns_same_family") == 0),
        "capacity": type_of_pitch() == "capacity",
    }
    sort_key = F.struct(-F.col("confidence_score"), "candidate_sku")
    prospects = (
        _scores(store, tables, as_of)
        .withColumn("list_name", explode_matching_labels(list_conditions))
        .groupBy("list_name", "account_id", "max_utilization", "min_months_left")
        .agg(
            F.count("*").alias("candidates"),
            F.min_by("candidate_sku", sort_key).alias("candidate_sku"),
            F.max("confidence_score").alias("confidence_score"),
        )
    )
    enriched = with_known_account(prospects, tables, "account_name")
    return enriched.join(ranks, PAIR_KEYS, "left").select(
        "list_name",
        "account_id",
        "account_name",
        "candidates",
        F.col("candidate_sku").alias("recommended_sku"),
        "confidence_score",
        "priority_rank",
        "max_utilization",
        "min_months_left",
    )


def recommendation_call_evidence(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF,
    user_id: str | None = None,
) -> DataFrame:
    """Return the candidate products mentioned on each account's calls, with a transcript passage.

    ``project_calls`` and ``pain_calls`` count how many of those calls also mention a technology
    change or a complaint, respectively. ``priority_rank`` is null if the product is not recommended.
    """
    tables = open_tables_for_user(spark, source, user_id)
    mentions = mention_summaries(tables).where(~F.col("sku").isin(*SERVICE_SKUS))
    candidates = mentions.join(owned_skus(tables), ["account_id", "sku"], "anti")
    ranks = _priority_ranks(TableStore(spark, target), tables, as_of)
    return candidates.withColumnRenamed("sku", "candidate_sku").join(
        ranks, PAIR_KEYS, "left"
    )


def recommendation_passages(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    account_id: int,
    as_of: date = DEFAULT_AS_OF,
    user_id: str | None = None,
) -> DataFrame:
    """Join one account's recommendations to every transcript line that mentions the product.

    A recommendation with no mentions yields a single row with a null passage.
    """
    tables = open_tables_for_user(spark, source, user_id)
    recommendations = list_recommendations(
        spark, tables, target, as_of=as_of, account_id=account_id
    )
    account = tables.accounts.where(F.col("account_id") == account_id)
    mentions = product_mentions(tables.replacing(accounts=account))
    passage_columns = ["file_path", "call_date", "line_no", "speaker", "passage"]
    passages = mentions.select(F.col("sku").alias("recommended_sku"), *passage_columns)
    return recommendations.join(passages, "recommended_sku", "left")


def _scores(store: TableStore, tables: Tables, as_of: date) -> DataFrame:
    """Read the shared scores for ``as_of`` with default options, computing them if missing."""
    if not store.is_complete(scores_table_name(as_of)):
        cross_sell_recommendations(
            store.spark, tables.shared, store.folder, as_of=as_of
        )
    return store.read(scores_table_name(as_of))


def _recommendations(store: TableStore, tables: Tables, as_of: date) -> DataFrame:
    return recommend_top_products(_scores(store, tables, as_of), tables)


def _priority_ranks(store: TableStore, tables: Tables, as_of: date) -> DataFrame:
    return _recommendations(store, tables, as_of).select(
        "account_id", F.col("recommended_sku").alias("candidate_sku"), "priority_rank"
    )
