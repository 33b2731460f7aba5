"""Customer asset table derived from the install base."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.columns import recode
from accountlens.functions.text import format_template
from accountlens.operators.accounts import with_known_account
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, Tables, open_tables

CUSTOMER_ASSETS = "customer_assets"


def customer_assets(tables: Tables) -> DataFrame:
    """Return install base rows that match an account, with derived keys. Duplicates are kept."""
    return with_known_account(
        tables.install_base, tables, "account_name", "city"
    ).select(
        F.md5(format_template("{account_id}{serial_num}")).alias("site_key"),
        "account_id",
        "account_name",
        "city",
        "serial_num",
        format_template("SUB-{serial_num}").alias("subscription_num"),
        "sku",
        "software_version",
        recode("platform", {"Virtual": "Virtual Edition"}, default="Appliance").alias(
            "edition"
        ),
        F.col("shipped_at").cast("date").alias("ship_date"),
        "service_end_at",
    )


def customer_assets_build(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write ``customer_assets``: deployed units with site key, subscription number and account."""
    assets_df = customer_assets(open_tables(spark, source))
    return TableStore(spark, target).replace(CUSTOMER_ASSETS, assets_df)
