"""Sales territory hierarchy, access grants and account territory codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.text import format_template, hash_bucket, format_serial_code
from accountlens.operators.accounts import covered_accounts
from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import number_rows, number_rows_per_group
from accountlens.sources.scratch import releases_scratch
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, Tables, open_tables

TERRITORY_HIERARCHY = "territory_hierarchy"
TERRITORY_ACCESS = "territory_access"
TERRITORIES_PER_REGION = 5

# Templates for an account's territory columns; k is the territory number within the region.
TERRITORY_CODE_TEMPLATES = {
    "territory_code": "AMER-{region}-00{k}",
    "territory_name": "{region} Territory {k}",
    "commission_code": "VTC-{region}-00{k}",
}


def territory_hierarchy(tables: Tables) -> DataFrame:
    """Return the territories in use with district and region, numbered globally and per region."""
    levels = ["territory", "district", "region"]
    sort_order = [F.asc_nulls_last(level) for level in levels]
    areas_df = (
        covered_accounts(tables).groupBy(*levels).agg(F.count("*").alias("accounts"))
    )
    areas_df = number_rows(areas_df, *sort_order, name="overall")
    return number_rows_per_group(
        areas_df, "region", *sort_order, name="in_region"
    ).select(
        *levels,
        format_serial_code("GA-", "overall", 4).alias("area_id"),
        format_template("AMER-{region}-{in_region}").alias("area_code"),
        format_template("DIS-{region}").alias("district_id"),
        format_template("REG-{region}").alias("region_id"),
        "accounts",
    )


def territory_access(tables: Tables) -> DataFrame:
    """Return each territory's account executives and sales engineers, with account counts."""
    assigned_user_id = F.explode(F.array_distinct(F.array("ae_user_id", "se_user_id")))
    grants_df = (
        covered_accounts(tables)
        .select("territory", assigned_user_id.alias("user_id"))
        .groupBy("territory", "user_id")
        .agg(F.count("*").alias("accounts"))
    )
    role = F.when(F.col("role_name").startswith("AE"), "AE").otherwise("SE")
    users_df = tables.sales_users.select(
        "user_id", "email", role.alias("permitted_role")
    )
    return lookup_join(grants_df, users_df, "user_id", "inner").select(
        "territory", "user_id", "email", "permitted_role", "accounts"
    )


def with_territory_codes(accounts_df: DataFrame) -> DataFrame:
    """Set the territory codes from a hash of the account ID, keeping all other columns."""
    territory_number = hash_bucket("account_id", TERRITORIES_PER_REGION) + 1
    return accounts_df.withColumns(
        {
            name: format_template(template, k=territory_number)
            for name, template in TERRITORY_CODE_TEMPLATES.items()
        }
    )


@releases_scratch
def territory_hierarchy_build(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write ``territory_hierarchy``: numbered territories, districts and regions."""
    hierarchy_df = territory_hierarchy(open_tables(spark, source))
    return TableStore(spark, target).replace(TERRITORY_HIERARCHY, hierarchy_df)


def territory_access_build(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write ``territory_access``: the users with access to each territory."""
    access_df = territory_access(open_tables(spark, source))
    return TableStore(spark, target).replace(TERRITORY_ACCESS, access_df)


def territory_code_update(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Distribute each region's accounts evenly across five territories and return the codes.

    The target ``accounts`` table is overwritten from the source, so new accounts also get codes.
    Codes depend only on the account ID and region, so they are stable across runs.
    """
    accounts_df = open_tables(spark, source).accounts
    updated_df = TableStore(spark, target).replace(
        "accounts", with_territory_codes(accounts_df)
    )
    return updated_df.select(
        "account_id", "account_name", "region", *TERRITORY_CODE_TEMPLATES
    )
