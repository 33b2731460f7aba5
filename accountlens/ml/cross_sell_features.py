"""Account and account-product pair features for the cross-sell model.

An account is treated as owning every SKU on its opportunity lines, regardless of deal outcome.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF, HALF_YEAR_DAYS
from accountlens.functions import cases
from accountlens.functions.columns import recode
from accountlens.functions.numbers import zero_if_null, safe_divide
from accountlens.operators.accounts import owned_skus, aggregate_per_account
from accountlens.operators.cooccurrence import shared_holders
from accountlens.operators.joins import join_summaries, lookup_join
from accountlens.operators.partitioning import repartition_by_row_count
from accountlens.operators.telemetry import account_signals, latest_usage
from accountlens.operators.unions import union_all
from accountlens.sources.scratch import materialize
from accountlens.sources.tables import Source, Tables, open_tables

PAIR_KEYS = ["account_id", "candidate_sku"]
SERVICE_SKUS = ("SUP-GOLD", "SUP-BASE", "SVC-SETUP", "SVC-CLASS")
STARTS_PER_TASK = 10_000

# Maps each product family to the feature that counts an account's products in that family.
FAMILY_COUNTS = {
    "Appliance": "appliance_count",
    "Cloud": "cloud_count",
    "Proxy": "proxy_count",
    "AI": "ai_count",
}
ACCOUNT_FEATURES = [
    "products_owned",
    *FAMILY_COUNTS.values(),
    "total_spend",
    "avg_http_lb",
    "avg_waf",
    "avg_bot_txn",
    "avg_endpoints",
    "avg_dns_zones",
    "dominant_signal",
    "case_count",
    "high_cases",
    "max_utilization",
    "min_months_left",
]
ACCOUNT_DEFAULTS = {
    **dict.fromkeys(ACCOUNT_FEATURES, 0),
    "dominant_signal": "unknown",
    "min_months_left": 12,
}
PAIR_FEATURES = [
    "family",
    "line_type",
    "list_price",
    "popularity",
    "owns_same_family",
    "co_purchase_score",
]
PAIR_DEFAULTS = {"list_price": 0, "popularity": 0, "co_purchase_score": 0}


def cross_sell_account_features(
    spark: SparkSession, source: Source, *, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Build account features from owned products, telemetry, recent cases and latest utilisation.

    Returns one row for every account. Numeric nulls default to 0, except ``min_months_left``,
    which defaults to 12. ``dominant_signal`` is ``unknown`` for accounts without telemetry.
    """
    tables = open_tables(spark, source)
    case_stats = aggregate_per_account(
        tables.support_cases.where(cases.created_in_last_days(HALF_YEAR_DAYS, as_of)),
        F.count("*").alias("case_count"),
        cases.high_cases(),
    )
    usage_stats = aggregate_per_account(
        latest_usage(tables),
        F.max("utilization").cast("double").alias("max_utilization"),
        F.min("months_left").alias("min_months_left"),
    )
    summaries = [
        _holdings(tables),
        account_signals(tables, as_of),
        case_stats,
        usage_stats,
    ]
    features = join_summaries(tables.accounts.select("account_id"), *summaries)
    return features.select("account_id", *ACCOUNT_FEATURES).fillna(ACCOUNT_DEFAULTS)


def co_purchase_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the co-purchase rate and candidate popularity for each product pair.

    The rate is directional: the share of ``owned_sku`` owners who also own ``candidate_sku``.
    Popularity is the share of all accounts with opportunity lines that own the candidate.
    """
    tables = open_tables(spark, source)
    return _co_purchases(materialize(owned_skus(tables)), _count_buyers(tables))


class PairFeatures:
    """Builds account-product pair features, shared by training and scoring so they cannot drift.

    An account is linked to a product by owning it, by owning a co-purchased SKU, or through the
    catalogue. Rows are partitioned by account before they are joined to the link table, which
    avoids shuffling the much larger set of resulting pairs.
    """

    def __init__(self, tables: Tables):
        owned = materialize(owned_skus(tables))
        num_buyers = _count_buyers(tables)
        self._products = materialize(
            _product_features(tables.products, owned, num_buyers)
        )
        self._links = materialize(
            _links(tables, self._products, _co_purchases(owned, num_buyers))
        )
        self._holdings = owned.select("account_id", _via_sku("sku"))
        self._shoppers = tables.accounts.select("account_id", _via_catalogue())

    def chosen(self, pairs: DataFrame, account_features: DataFrame) -> DataFrame:
        """Deduplicate the given pairs and add all features, whether or not the product is owned.

        Only links to these pairs are joined. Left joins retain pairs that have no links, so the
        pairs are shuffled once, by account, and no join back to the input is needed.
        """
        distinct_pairs = pairs.select(*PAIR_KEYS).repartition("account_id").distinct()
        link_keys = distinct_pairs.join(
            self._holdings.hint("merge"), "account_id", "left"
        )
        linked = self._linked(link_keys, ["via", "candidate_sku"], "left")
        return self._describe(linked, account_features)

    def candidates(self, account_features: DataFrame) -> DataFrame:
        """Pair each account with every non-service product it does not own, with all features."""
        linked = self._linked(
            _repartition_by_account(self._holdings.unionByName(self._shoppers)), ["via"]
        )
        eligible_pairs = linked.where(F.col("is_offered") & F.isnull("is_owned"))
        return self._describe(eligible_pairs, account_features)

    def _linked(
        self, link_keys: DataFrame, on: list[str], how: str = "inner"
    ) -> DataFrame:
        return (
            lookup_join(link_keys, self._links, on, how)
            .groupBy(*PAIR_KEYS)
            .agg(
                F.avg("co_purchase_rate").alias("co_purchase_score"),
                F.bool_or("is_owned").alias("is_owned"),
                F.bool_or("is_offered").alias("is_offered"),
            )
        )

    def _describe(self, pairs: DataFrame, account_features: DataFrame) -> DataFrame:
        enriched = lookup_join(
            join_summaries(pairs, account_features), self._products, "candidate_sku"
        )
        return with_defaults(enriched).select(
            *PAIR_KEYS, *PAIR_FEATURES, *ACCOUNT_FEATURES
        )


def with_defaults(pairs: DataFrame) -> DataFrame:
    """Derive ``owns_same_family`` from the family counts and fill null features with defaults."""
    owned_in_family = recode(
        "family", {f: F.col(column) for f, column in FAMILY_COUNTS.items()}
    )
    flagged = pairs.withColumn(
        "owns_same_family", (zero_if_null(owned_in_family) > 0).cast("int")
    )
    return flagged.fillna(ACCOUNT_DEFAULTS | PAIR_DEFAULTS)


def _repartition_by_account(df: DataFrame) -> DataFrame:
    return repartition_by_row_count(df, ["account_id"], STARTS_PER_TASK)


def _links(tables: Tables, all_skus: DataFrame, co_purchases: DataFrame) -> DataFrame:
    """Map each ``via`` join key (a SKU or the catalogue) to products. Services are not offered."""
    catalogue_links = tables.products.where(~F.col("sku").isin(*SERVICE_SKUS)).select(
        _via_catalogue(),
        F.col("sku").alias("candidate_sku"),
        F.lit(True).alias("is_offered"),
    )
    ownership_links = all_skus.select(
        _via_sku("candidate_sku"), "candidate_sku", F.lit(True).alias("is_owned")
    )
    co_purchase_links = co_purchases.select(
        _via_sku("owned_sku"), "candidate_sku", "co_purchase_rate"
    )
    return union_all([catalogue_links, ownership_links, co_purchase_links])


def _via_sku(sku_column: str) -> Column:
    return F.concat(F.lit("sku "), sku_column).alias("via")


def _via_catalogue() -> Column:
    return F.lit("catalogue").alias("via")


def _count_buyers(tables: Tables) -> int:
    return tables.opportunity_lines.select("account_id").dropna().distinct().count()


def _co_purchases(owned: DataFrame, num_buyers: int) -> DataFrame:
    return shared_holders(owned, "account_id", "sku").select(
        F.col("item").alias("owned_sku"),
        F.col("other_item").alias("candidate_sku"),
        F.col("shared_holders").alias("both_owners"),
        safe_divide("shared_holders", "item_holders").alias("co_purchase_rate"),
        safe_divide("other_holders", F.lit(num_buyers)).alias("candidate_popularity"),
    )


def _product_features(
    products: DataFrame, owned: DataFrame, num_buyers: int
) -> DataFrame:
    """Return one row of product features per SKU that is in the catalogue or has an owner."""
    popularity = owned.groupBy("sku").agg(
        safe_divide(F.count("*"), F.lit(num_buyers)).alias("popularity")
    )
    return products.join(popularity, "sku", "full").select(
        F.col("sku").alias("candidate_sku"),
        "family",
        "line_type",
        "list_price",
        "popularity",
    )


def _holdings(tables: Tables) -> DataFrame:
    spend_by_sku = (
        tables.opportunity_lines.where(F.col("sku").isNotNull())
        .groupBy("account_id", "sku")
        .agg(F.sum("total_price").alias("spend"))
    )
    return aggregate_per_account(
        lookup_join(spend_by_sku, tables.products.select("sku", "family"), "sku"),
        F.count("*").alias("products_owned"),
        *(
            F.count_if(F.col("family") == f).alias(column)
            for f, column in FAMILY_COUNTS.items()
        ),
        F.sum("spend").cast("decimal(28,2)").alias("total_spend"),
    )
