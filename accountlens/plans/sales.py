"""The sales semantic model and its predefined queries."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions import deals
from accountlens.functions.columns import is_true, recode
from accountlens.operators.accounts import covered_accounts
from accountlens.plans.model import (
    Dimension,
    Entity,
    Metric,
    Relationship,
    SemanticModel,
    Test,
)
from accountlens.sources.tables import Source, Tables, open_tables

SALES_METRICS = (
    "total_amount",
    "total_arr",
    "total_bookings",
    "deal_count",
    "average_deal_size",
    "win_rate",
    "total_line_value",
    "account_count",
)

# Maps each sales region to its teams' time zone.
TIME_ZONES = {
    "West": "Pacific",
    "Mountain": "Mountain",
    "Central": "Central",
    "East": "Eastern",
}


def account_model(tables: Tables) -> SemanticModel:
    """Build the base model of accounts and sales teams that all other models extend."""
    account_dim = partial(Dimension, "accounts")
    team_dim = partial(Dimension, "sales_team")
    return SemanticModel(
        Entity(
            "accounts",
            tables.accounts,
            ["account_id"],
            "One row per customer company.",
            synonyms=["customers", "customer accounts"],
        ),
        Entity(
            "sales_team",
            covered_accounts(tables),
            ["account_id"],
            "One row per covered account.",
        ),
        Entity(
            "executives", tables.sales_users, ["user_id"], "The staff who own accounts."
        ),
        Entity(
            "engineers",
            tables.sales_users,
            ["user_id"],
            "The staff who advise accounts.",
        ),
        Entity(
            "prospectors",
            tables.sales_users,
            ["user_id"],
            "The staff who find new deals.",
        ),
        Relationship("accounts", ["account_id"], "sales_team"),
        Relationship("accounts", ["ae_user_id"], "executives"),
        Relationship("accounts", ["se_user_id"], "engineers"),
        Relationship("accounts", ["sdr_user_id"], "prospectors"),
        account_dim("account_id"),
        account_dim("account_name", ["customer name", "company name"]),
        account_dim(
            "industry",
            ["vertical", "sector"],
            category="The customer's line of business.",
        ),
        account_dim(
            "region",
            ["territory region", "geographic region"],
            category="The sales region.",
        ),
        account_dim("district"),
        account_dim("city"),
        account_dim("annual_revenue"),
        account_dim("employee_count"),
        team_dim("territory", category="The territory whose team covers the account."),
        team_dim(
            "timezone",
            ["time zone"],
            recode("region", TIME_ZONES),
            "The team's time zone.",
        ),
        Dimension(
            "executives",
            "ae_name",
            ["account executive", "AE", "sales rep"],
            "full_name",
        ),
        Dimension("engineers", "se_name", ["solutions engineer", "SE"], "full_name"),
        Dimension("prospectors", "sdr_name", ["SDR"], "full_name"),
        Metric("accounts", "account_count", "count", F.lit(1)),
    )


def sales_model(tables: Tables) -> SemanticModel:
    """Build the model of accounts, deals, line items and products, with sales terms as synonyms."""
    won_if_closed = F.when(deals.is_closed(), is_true(deals.is_won()).cast("int"))
    deal_dim = partial(Dimension, "opportunities")
    product_dim = partial(Dimension, "products")
    deal_metric = partial(Metric, "opportunities")
    return account_model(tables).extended(
        Entity(
            "opportunities",
            tables.opportunities,
            ["opportunity_id"],
            "One row per deal, whether won, lost or in progress.",
            synonyms=["deals", "opps"],
        ),
        Entity(
            "lines",
            tables.opportunity_lines,
            ["line_id"],
            "One row per product on a deal.",
        ),
        Entity(
            "products", tables.products, ["sku"], "One row per entry of the catalogue."
        ),
        Relationship("opportunities", ["account_id"], "accounts"),
        Relationship("lines", ["opportunity_id"], "opportunities"),
        Relationship("lines", ["sku"], "products"),
        deal_dim("opportunity_id"),
        deal_dim("opportunity_name"),
        deal_dim(
            "deal_type",
            ["deal type", "business type", "type"],
            category="The kind of deal.",
        ),
        deal_dim("is_renewal", value=deals.is_of_type(deals.RENEWAL)),
        deal_dim(
            "stage",
            ["deal stage", "opportunity status"],
            category="How far the deal has come.",
        ),
        deal_dim("is_won"),
        deal_dim("is_closed"),
        deal_dim("close_date"),
        deal_dim(
            "competitor",
            ["competitive threat", "lost to"],
            category="The rival in the deal.",
        ),
        deal_dim(
            "loss_reason",
            ["why we lost", "loss reason"],
            category="Why the deal was lost.",
        ),
        deal_dim("amount"),
        deal_dim("term_months"),
        product_dim("sku"),
        product_dim("product_name"),
        product_dim(
            "brand",
            ["product line", "product brand"],
            category="The name it is sold under.",
        ),
        product_dim(
            "family", ["product family"], category="The group of related products."
        ),
        product_dim(
            "line_type",
            ["product type", "type"],
            category="How it is delivered and billed.",
        ),
        product_dim("list_price"),
        deal_metric(
            "total_amount", "sum", "amount", ["pipeline value", "total pipeline"]
        ),
        deal_metric(
            "total_arr", "sum", "arr", ["annual recurring revenue", "total ARR"]
        ),
        deal_metric(
            "total_bookings",
            "sum",
            "booking",
            ["total contract value", "TCV", "bookings"],
        ),
        deal_metric(
            "deal_count", "count", F.lit(1), ["number of deals", "opportunity count"]
        ),
        deal_metric("average_deal_size", "mean", "amount", ["avg deal size"]),
        deal_metric(
            "win_rate", "mean", won_if_closed, ["close rate", "conversion rate"]
        ),
        Metric("lines", "line_count", "count", F.lit(1)),
        Metric("lines", "total_line_value", "sum", "total_price", ["line value"]),
        Metric("lines", "total_quantity", "sum", "quantity"),
        Metric("products", "product_count", "count", F.lit(1)),
        Metric("products", "average_list_price", "mean", "list_price"),
    )


def with_recommendations(
    model: SemanticModel, recommendations: DataFrame
) -> SemanticModel:
    """Extend the model with cross-sell recommendations, joined to accounts on ``account_id``."""
    return model.extended(
        Entity(
            "recommendations", recommendations, key=["account_id", "recommended_sku"]
        ),
        Relationship("recommendations", ["account_id"], "accounts"),
        Dimension(
            "recommendations", "recommended_sku", ["recommended product", "suggestion"]
        ),
        Dimension(
            "recommendations", "recommendation_type", ["type", "cross-sell or upsell"]
        ),
        Dimension("recommendations", "confidence_score"),
        Dimension("recommendations", "rationale", ["reason", "why"]),
        Metric("recommendations", "recommendation_count", "count", "recommended_sku"),
        Metric("recommendations", "average_confidence", "mean", "confidence_score"),
    )


def ask_sales_model(
    spark: SparkSession,
    source: Source,
    *,
    dimensions: Sequence[str],
    metrics: Sequence[str] = (),
    where: Mapping[str, Test] | None = None,
    order_by: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Run an ad hoc query on the sales model using dimension and metric names."""
    model = sales_model(open_tables(spark, source))
    return model.query(dimensions, metrics, where, order_by, limit)


def semantic_model_dictionary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales model's data dictionary: tables, categorical dimensions and their values."""
    return sales_model(open_tables(spark, source)).dictionary()


def semantic_sales_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Return the eight headline sales metrics for each region.

    Deals and line items are grouped by their account's region, or under null if it is unknown.
    ``win_rate`` is the fraction of closed deals that were won, from 0 to 1.
    """
    return ask_sales_model(spark, source, dimensions=["region"], metrics=SALES_METRICS)


def semantic_line_value_by_brand(spark: SparkSession, source: Source) -> DataFrame:
    """Return line item value by brand, industry and account executive, queried by synonym.

    Line items join to accounts through their deal, not on their own account ID.
    """
    return ask_sales_model(
        spark,
        source,
        dimensions=["product line", "vertical", "sales rep"],
        metrics=["line_count", "line value"],
    )


def semantic_failed_expansions(
    spark: SparkSession, source: Source, *, limit: int = 20
) -> DataFrame:
    """Return the largest lost expansion deals, with their loss reason and competitor."""
    return ask_sales_model(
        spark,
        source,
        dimensions=[
            "opportunity_id",
            "opportunity_name",
            "customer name",
            "why we lost",
            "lost to",
            "amount",
        ],
        where={
            "deal type": deals.EXPANSION,
            "is_closed": True,
            "is_won": False,
            "account_id": F.isnotnull,
        },
        order_by=["-amount", "opportunity_id"],
        limit=limit,
    )


def deals_by_stage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the deal count and total amount by deal type and stage."""
    return ask_sales_model(
        spark,
        source,
        dimensions=["deal type", "stage"],
        metrics=["deal_count", "total_amount"],
    )


def open_expansion_value(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and total amount of open expansion deals as a single row."""
    return ask_sales_model(
        spark,
        source,
        dimensions=[],
        metrics=["deal_count", "total_amount"],
        where={"deal type": deals.EXPANSION, "is_closed": False},
    )


def losses_by_competitor(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and total amount of deals lost to each competitor."""
    return ask_sales_model(
        spark,
        source,
        dimensions=["lost to"],
        metrics=["deal_count", "total_amount"],
        where={"is_closed": True, "is_won": False, "lost to": F.isnotnull},
    )


def brand_catalogue_and_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return each brand's product count, average list price, and line item count and value."""
    metrics = ["product_count", "average_list_price", "line_count", "total_line_value"]
    return ask_sales_model(spark, source, dimensions=["brand"], metrics=metrics)
