"""Tables derived from deals and their line items."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.config import DEFAULT_AS_OF
from accountlens.functions import deals
from accountlens.functions.columns import explode_matching_labels, recode
from accountlens.functions.text import format_template, hash_bucket, format_serial_code
from accountlens.functions.timing import in_last_days
from accountlens.operators.accounts import with_known_account
from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import number_rows
from accountlens.sources.scratch import releases_scratch
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, Tables, open_tables

LINE_ITEMS_FLAT = "line_items_flat"
DEAL_SNAPSHOTS = "deal_snapshots"
QUOTES = "quotes"

SNAPSHOT_WEEKS = 12
LATE_STAGES = ("Proposal Sent", "Negotiation")
QUOTED_STAGES = (*LATE_STAGES, "Renewal Pending", deals.WON_STAGE, deals.LOST_STAGE)
QUOTE_VALID_DAYS = 90
APPROVAL_LEAD_DAYS = 5

# Percentage of eligible products to attach, by deal type.
ATTACH_RATE_PCT = {deals.NEW_BUSINESS: 15, deals.EXPANSION: 20, deals.RENEWAL: 8}


def line_items_flat(tables: Tables) -> DataFrame:
    """Join each line item to its deal and its own account, which may differ from the deal's."""
    deal_columns = ["opportunity_name", "created_at", "close_date"]
    account_columns = ["account_name", "industry", "region", "district", "territory"]
    deals_df = tables.opportunities.select("opportunity_id", *deal_columns)
    lines_df = lookup_join(
        tables.opportunity_lines, deals_df, "opportunity_id", "inner"
    )
    return with_known_account(lines_df, tables, *account_columns).select(
        "line_id",
        F.md5(format_template("{line_id}-col")).alias("line_key"),
        "opportunity_id",
        *deal_columns,
        "account_id",
        *account_columns,
        "sku",
        "quantity",
        "total_price",
    )


def deal_snapshots(
    tables: Tables, as_of: date, weeks: int = SNAPSHOT_WEEKS
) -> DataFrame:
    """Return the line items of deals that were open on each of the last ``weeks`` Sundays.

    Snapshot dates are exploded after the joins, so each line item is shuffled only once.
    """
    last_sunday = as_of - timedelta(days=as_of.isoweekday() % 7)
    snapshot_dates = [last_sunday - timedelta(weeks=offset) for offset in range(weeks)]
    pipeline_df = tables.opportunities.where(
        _is_open_on(F.lit(min(snapshot_dates)))
    ).select("opportunity_id", "account_id", "stage", "is_closed", "close_date")
    enriched_df = with_known_account(
        pipeline_df, tables, "account_name", "territory", "region"
    )
    lines_df = tables.opportunity_lines.select(
        "line_id", "opportunity_id", "sku", "total_price"
    )
    return (
        lookup_join(lines_df, enriched_df, "opportunity_id", "inner")
        .withColumn("snapshot_date", F.explode(F.lit(snapshot_dates)))
        .where(_is_open_on(F.col("snapshot_date")))
        .select(
            "snapshot_date",
            "line_id",
            "opportunity_id",
            _stage_at_snapshot(as_of).alias("stage"),
            "close_date",
            "sku",
            "total_price",
            "account_name",
            "territory",
            "region",
        )
    )


def quotes(tables: Tables) -> DataFrame:
    """Return one quote per deal at or past the proposal stage, numbered in deal ID order."""
    status = F.when(deals.is_won(), "Accepted").when(
        deals.is_closed_not_won(), "Rejected"
    )
    approved_date = F.when(deals.is_won(), F.date_sub("close_date", APPROVAL_LEAD_DAYS))
    quotes_df = tables.opportunities.where(F.col("stage").isin(*QUOTED_STAGES)).select(
        "opportunity_id",
        "account_id",
        "amount",
        status.otherwise("Draft").alias("status"),
        approved_date.alias("approved_date"),
        F.col("created_at").alias("starts_at"),
        (F.col("created_at") + F.make_dt_interval(F.lit(QUOTE_VALID_DAYS))).alias(
            "ends_at"
        ),
        F.when(deals.is_closed(), "N").otherwise("Y").alias("active_flag"),
    )
    return number_rows(quotes_df, "opportunity_id", name="number").select(
        "opportunity_id",
        format_serial_code("QT", "number", 8).alias("quote_num"),
        F.md5(format_template("{opportunity_id}-quote-{number}")).alias("quote_key"),
        *quotes_df.columns[1:],
    )


def line_items_flat_build(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write ``line_items_flat``: line items denormalized with deal, account and territory."""
    line_items_df = line_items_flat(open_tables(spark, source))
    return TableStore(spark, target).replace(LINE_ITEMS_FLAT, line_items_df)


def weekly_deal_snapshots(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write ``deal_snapshots``: twelve weekly snapshots of the line items in the pipeline.

    There is one row per line item and Sunday. Open deals appear in every snapshot, and closed deals
    up to their close date. The table is fully overwritten, so reruns are idempotent.
    """
    snapshots_df = deal_snapshots(open_tables(spark, source), as_of)
    return TableStore(spark, target).replace(DEAL_SNAPSHOTS, snapshots_df)


@releases_scratch
def quotes_build(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write ``quotes``: a sequentially numbered quote for each proposed or closed deal."""
    return TableStore(spark, target).replace(QUOTES, quotes(open_tables(spark, source)))


def product_attachment_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Return a deterministic sample of active products to attach to each deal.

    Won new business is eligible for appliances, expansions for the Cloud, Proxy and AI families,
    and renewals for any product. Sampling uses a hash of the deal ID and SKU, so each pair is
    selected independently of other rows.
    """
    tables = open_tables(spark, source)
    eligibility_rules = {
        deals.NEW_BUSINESS: F.col("family") == "Appliance",
        deals.EXPANSION: F.col("family").isin("Cloud", "Proxy", "AI"),
        deals.RENEWAL: F.lit(True),
    }
    offers_df = tables.products.where(F.col("status") == "Active").select(
        "sku", "family", explode_matching_labels(eligibility_rules).alias("deal_type")
    )
    eligible_df = tables.opportunities.where(
        ~deals.is_of_type(deals.NEW_BUSINESS) | deals.is_won()
    )
    return (
        lookup_join(
            eligible_df.select("opportunity_id", "deal_type"),
            offers_df,
            "deal_type",
            "inner",
        )
        .withColumn(
            "bucket", hash_bucket(format_template("{opportunity_id}{sku}"), 100)
        )
        .where(F.col("bucket") < recode("deal_type", ATTACH_RATE_PCT))
        .select("opportunity_id", "sku", "deal_type", "family", "bucket")
    )


def _is_open_on(snapshot_date: Column) -> Column:
    return deals.is_open() | (
        deals.is_closed() & (snapshot_date <= F.col("close_date"))
    )


def _stage_at_snapshot(as_of: date) -> Column:
    """Estimate the deal's stage on the snapshot date.

    Stage history is not stored, so open deals are assumed to have advanced every four weeks.
    """
    older_than_eight_weeks = ~in_last_days("snapshot_date", 56, as_of)
    older_than_four_weeks = ~in_last_days("snapshot_date", 28, as_of)
    is_late_stage = F.col("stage").isin(*LATE_STAGES)
    return (
        F.when(deals.is_open() & older_than_eight_weeks, "Discovery")
        .when(
            deals.is_open() & older_than_four_weeks & is_late_stage,
            "Technical Evaluation",
        )
        .otherwise(F.col("stage"))
    )
