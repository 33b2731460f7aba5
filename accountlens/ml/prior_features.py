"""Point-in-time cross-sell features, computed as of each closed expansion deal's creation date.

The standard training set uses an account's current state, which includes the deal whose outcome is
the label. Here each row uses only data from before its deal, which prevents target leakage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.concurrency import run_steps_concurrently
from accountlens.config import HALF_YEAR_DAYS, SIGNAL_LOOKBACK_DAYS
from accountlens.functions import cases, deals
from accountlens.functions.numbers import safe_divide
from accountlens.functions.signals import SIGNAL_GAUGES, dominant_signal
from accountlens.functions.timing import start_of_month
from accountlens.ml.cross_sell_features import (
    ACCOUNT_FEATURES,
    FAMILY_COUNTS,
    PAIR_FEATURES,
    PAIR_KEYS,
    with_defaults,
)
from accountlens.ml.registry import DEFAULT_VERSION
from accountlens.operators.accounts import with_known_account
from accountlens.operators.history import (
    MAX_FILTERED_MOMENTS,
    prefilter_lookback,
    totals_before,
)
from accountlens.operators.joins import join_summaries, lookup_join
from accountlens.operators.merging import sum_by_key
from accountlens.operators.telemetry import (
    account_day_partial_totals,
    account_day_totals,
)
from accountlens.operators.unions import union_all
from accountlens.sources.scratch import materialize, releases_scratch
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, Tables, open_tables

PRIOR_TRAINING_SET = "expansion_prior_training_set"

_SNAPSHOT_KEYS = ["account_id", "as_of"]


@releases_scratch
def expansion_deal_prior_features(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    version: str = DEFAULT_VERSION,
) -> DataFrame:
    """Write a point-in-time training set with one row per product of each closed expansion deal.

    ``as_of`` is the deal's creation date. Ownership, popularity and co-purchase rates count only
    deals that were created and won before that date. Telemetry features cover the preceding 60
    days, support cases the preceding 180 days, and usage the previous month.
    """
    tables = open_tables(spark, source)
    examples, purchases = run_steps_concurrently(
        spark,
        lambda: materialize(_build_examples(tables)),
        lambda: materialize(_purchases(tables)),
    )
    acquisitions = materialize(
        purchases.dropna(subset="sku")
        .groupBy("account_id", "sku")
        .agg(F.min("day").alias("day"))
    )
    account_features, popularity, scores = run_steps_concurrently(
        spark,
        lambda: materialize(
            _account_features(examples, purchases, acquisitions, tables)
        ),
        lambda: materialize(_popularity(examples, purchases, acquisitions)),
        lambda: materialize(_co_purchase_scores(examples, acquisitions)),
    )
    enriched = lookup_join(examples, account_features, _SNAPSHOT_KEYS)
    enriched = lookup_join(enriched, popularity, ["candidate_sku", "as_of"])
    enriched = lookup_join(enriched, scores, [*PAIR_KEYS, "as_of"])
    training_set = with_defaults(enriched).select(
        "opportunity_id",
        *PAIR_KEYS,
        "as_of",
        "target",
        *ACCOUNT_FEATURES,
        *PAIR_FEATURES,
    )
    return TableStore(spark, target).replace(
        f"{PRIOR_TRAINING_SET}/{version}", training_set
    )


def _build_examples(tables: Tables) -> DataFrame:
    is_closed = F.col("stage").isin(deals.WON_STAGE, deals.LOST_STAGE)
    closed_deals = tables.opportunities.where(
        deals.is_of_type(deals.EXPANSION) & is_closed & F.col("created_at").isNotNull()
    ).select(
        "opportunity_id",
        F.to_date("created_at").alias("as_of"),
        (F.col("stage") == deals.WON_STAGE).cast("int").alias("target"),
    )
    lines = tables.opportunity_lines.select("opportunity_id", "account_id", "sku")
    lines = lookup_join(lines, closed_deals, "opportunity_id", "inner").distinct()
    valid_lines = with_known_account(lines, tables)
    products = tables.products.select("sku", "family", "line_type", "list_price")
    return lookup_join(valid_lines, products, "sku", "inner").withColumnRenamed(
        "sku", "candidate_sku"
    )


def _purchases(tables: Tables) -> DataFrame:
    """Sum spend per account, SKU and ``day``, the date on which the deal was known to be won."""
    has_dates = F.col("created_at").isNotNull() & F.col("close_date").isNotNull()
    won_deals = tables.opportunities.where(
        (F.col("stage") == deals.WON_STAGE) & has_dates
    ).select(
        "opportunity_id", F.greatest(F.to_date("created_at"), "close_date").alias("day")
    )
    lines = tables.opportunity_lines.where(F.col("account_id").isNotNull())
    return (
        lookup_join(lines, won_deals, "opportunity_id", "inner")
        .groupBy("account_id", "sku", "day")
        .agg(F.sum("total_price").alias("total_spend"))
    )


def _account_features(
    snapshots: DataFrame, purchases: DataFrame, acquisitions: DataFrame, tables: Tables
) -> DataFrame:
    """Build account-level features, with one row per account and ``as_of``."""
    product_deltas = lookup_join(
        acquisitions, tables.products.select("sku", "family"), "sku"
    ).select(
        "account_id",
        "day",
        F.lit(1).alias("products_owned"),
        *(
            (F.col("family") == f).cast("int").alias(count_col)
            for f, count_col in FAMILY_COUNTS.items()
        ),
    )
    spend_deltas = purchases.dropna(subset="sku").drop("sku")
    daily_deltas = sum_by_key(
        union_all([product_deltas, spend_deltas]), ["account_id", "day"]
    )
    holdings = totals_before(snapshots, daily_deltas, ["account_id"]).withColumns(
        {
            "total_spend": F.col("total_spend").cast("decimal(28,2)"),
            "month": start_of_month("as_of"),
        }
    )

    daily_cases = tables.support_cases.groupBy(
        "account_id", F.to_date("created_at").alias("day")
    ).agg(F.count("*").alias("case_count"), cases.high_cases())
    support = totals_before(snapshots, daily_cases, ["account_id"], HALF_YEAR_DAYS)

    readings = _daily_telemetry(snapshots, tables.telemetry_daily).withColumnRenamed(
        "observation_date", "day"
    )
    telemetry = (
        totals_before(snapshots, readings, ["account_id"], SIGNAL_LOOKBACK_DAYS)
        .where(F.col("day_rows") > 0)
        .withColumns(
            {
                f"avg_{g}": safe_divide(f"sum_{g}", f"readings_{g}")
                for g in SIGNAL_GAUGES
            }
        )
        .withColumn("dominant_signal", dominant_signal())
    )

    next_month = F.add_months(start_of_month("month_start"), 1).alias("month")
    usage = tables.usage_monthly.groupBy("account_id", next_month).agg(
        F.max(F.try_divide("used_qty", "entitled_qty"))
        .cast("double")
        .alias("max_utilization"),
        F.min("months_left").alias("min_months_left"),
    )
    features = join_summaries(holdings, support, telemetry, on=_SNAPSHOT_KEYS)
    return features.join(usage, ["account_id", "month"], "left").select(
        *_SNAPSHOT_KEYS, *ACCOUNT_FEATURES
    )


def _daily_telemetry(snapshots: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Aggregate telemetry per account and day, prefiltering it before the shuffle.

    With too many snapshots to filter on, use partial totals so that it is shuffled only once.
    """
    if snapshots.count() > MAX_FILTERED_MOMENTS:
        return account_day_partial_totals(telemetry)
    return account_day_totals(
        prefilter_lookback(
            telemetry,
            snapshots,
            ["account_id"],
            "observation_date",
            SIGNAL_LOOKBACK_DAYS,
        )
    )


def _popularity(
    examples: DataFrame, purchases: DataFrame, acquisitions: DataFrame
) -> DataFrame:
    """Compute the share of accounts with a purchase before ``as_of`` that owned each candidate."""
    first_purchases = purchases.groupBy("account_id").agg(F.min("day").alias("day"))
    buyer_counts = _count_prior_events(examples, first_purchases, [], "buyers")
    owned = acquisitions.withColumnRenamed("sku", "candidate_sku")
    owner_counts = _count_prior_events(examples, owned, ["candidate_sku"], "owners")
    share = safe_divide("owners", "buyers").alias("popularity")
    return owner_counts.join(buyer_counts, "as_of").select(
        "candidate_sku", "as_of", share
    )


def _co_purchase_scores(examples: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Average, over an account's SKUs, the share of their owners that also owned the candidate.

    ``acquisitions`` has one row per account and SKU, so the number of pairs per account is bounded
    by the catalogue size, regardless of its number of deals.
    """
    is_other_sku = F.col("sku") != F.col("candidate_sku")
    offers = examples.select(*PAIR_KEYS, "as_of").distinct()
    owned = lookup_join(offers, acquisitions, "account_id", "inner")
    owned = owned.where(is_other_sku & (F.col("day") < F.col("as_of"))).drop("day")

    candidates = acquisitions.withColumnsRenamed(
        {"sku": "candidate_sku", "day": "other_day"}
    )
    candidates = lookup_join(
        candidates, offers.select("candidate_sku").distinct(), "candidate_sku", "semi"
    )
    co_purchases = candidates.join(acquisitions, "account_id").where(is_other_sku)
    co_purchases = co_purchases.withColumn("day", F.greatest("day", "other_day"))

    pair_counts = _count_prior_events(
        owned, co_purchases, ["sku", "candidate_sku"], "both"
    )
    owner_counts = _count_prior_events(owned, acquisitions, ["sku"], "owners")
    rates = materialize(
        pair_counts.where(F.col("both") > 0).join(owner_counts, ["sku", "as_of"])
    )
    return (
        lookup_join(owned, rates, ["sku", "candidate_sku", "as_of"], "inner")
        .groupBy(*PAIR_KEYS, "as_of")
        .agg(F.avg(safe_divide("both", "owners")).alias("co_purchase_score"))
    )


def _count_prior_events(
    snapshots: DataFrame, events: DataFrame, keys: list[str], name: str
) -> DataFrame:
    return totals_before(
        snapshots, events.groupBy(*keys, "day").agg(F.count("*").alias(name)), keys
    )
