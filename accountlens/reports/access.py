"""Row-level security: restrict a sales user to the rows of the accounts they can access.

Access is granted by matching scopes. Each user has one scope, determined by their role: their user
ID, their territory, their region, or global. An account belongs to the scopes of its team members,
its territory and its region. Joining on scope avoids materialising every user-account pair.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions import deals
from accountlens.functions.text import format_template
from accountlens.operators.joins import join_summaries, lookup_join
from accountlens.operators.merging import sum_by_key
from accountlens.operators.unions import union_all
from accountlens.sources.tables import Source, Tables, open_tables
from accountlens.transcripts.names import account_stem, file_stem

GLOBAL_SCOPE = "everything"
TEAM_ROLES = ("AE", "SE", "SDR", "CSM")


def filter_visible_rows(df: DataFrame, tables: Tables, user_id: str) -> DataFrame:
    """Filter a DataFrame with an ``account_id`` column to the rows visible to the user."""
    accounts_df = _visible_accounts(tables, user_id)
    return df if accounts_df is None else _filter_by_accounts(df, accounts_df)


def filter_visible_tables(tables: Tables, user_id: str) -> Tables:
    """Filter all tables to the rows visible to the user, for use as any report's ``source``.

    Bot traffic is filtered by its tenant's accounts, and calls by the account in the file name. The
    sales user and product tables are unrestricted. Recommendations and call searches are still
    built from all rows and filtered afterwards. Other jobs persist results from the filtered input,
    so they need a separate target for each user.
    """
    accounts_df = _visible_accounts(tables, user_id)
    if accounts_df is None:
        return tables

    def load_filtered_table(name: str) -> DataFrame:
        df = tables[name]
        if name == "bot_traffic":
            tenants_df = _filter_by_accounts(
                tables.tenant_subscriptions, accounts_df
            ).select("tenant_id")
            return lookup_join(df, tenants_df.distinct(), "tenant_id", "semi").select(
                *df.columns
            )
        if name == "call_files":
            stems_df = accounts_df.select(account_stem().alias("stem")).distinct()
            calls_df = df.withColumn("stem", file_stem())
            return lookup_join(calls_df, stems_df, "stem", "semi").select(*df.columns)
        return (
            df
            if name in ("sales_users", "products")
            else _filter_by_accounts(df, accounts_df)
        )

    return Tables(load_filtered_table, shared=tables.shared)


def open_tables_for_user(
    spark: SparkSession, source: Source, user_id: str | None
) -> Tables:
    """Open a job's source tables, applying :func:`filter_visible_tables` if a user is given."""
    tables = open_tables(spark, source)
    return tables if user_id is None else filter_visible_tables(tables, user_id)


def account_scopes(tables: Tables) -> DataFrame:
    """Return each ``account_id`` with its array of ``scopes``."""
    return tables.accounts.select("account_id", _account_scopes().alias("scopes"))


def explode_scopes() -> Column:
    """Explode the nullable ``scopes`` array, always including the global scope."""
    return F.explode(F.array_append(F.coalesce("scopes", F.array()), GLOBAL_SCOPE))


def explode_calls_by_scope(calls_df: DataFrame, tables: Tables) -> DataFrame:
    """Repeat each row for every ``scope`` that can access the call in its ``file_path``."""
    stem_scopes_df = tables.accounts.select(
        account_stem().alias("stem"), F.explode(_account_scopes()).alias("scope")
    )
    matched_df = lookup_join(
        calls_df.withColumn("stem", file_stem()),
        stem_scopes_df.distinct(),
        "stem",
        "inner",
    )
    return matched_df.drop("stem").unionByName(
        calls_df.withColumn("scope", F.lit(GLOBAL_SCOPE))
    )


def join_scope_users(scoped_df: DataFrame, tables: Tables) -> DataFrame:
    """Join to sales users on ``scope``, repeating each row for every matching ``user_id``."""
    users_df = tables.sales_users.select("user_id", _user_scope().alias("scope"))
    return lookup_join(scoped_df, users_df, "scope", "inner").drop("scope")


def row_level_access_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Count the accounts, cases, deals and telemetry rows visible to each sales user.

    Comparing these totals between roles is the quickest check that the access rules work as
    intended.
    """
    tables = open_tables(spark, source)
    aggs_by_table = {
        "accounts": [F.count("*").alias("accounts")],
        "support_cases": [F.count("*").alias("cases")],
        "opportunities": [F.count("*").alias("deals"), deals.open_amount()],
        "telemetry_daily": [F.count("*").alias("telemetry_rows")],
    }
    account_totals_df = union_all(
        tables[name].groupBy("account_id").agg(*aggs)
        for name, aggs in aggs_by_table.items()
    )
    scoped_df = join_summaries(account_totals_df, account_scopes(tables)).withColumn(
        "scope", explode_scopes()
    )
    scope_totals_df = sum_by_key(scoped_df.drop("account_id", "scopes"), ["scope"])
    users_df = tables.sales_users.select("user_id", _user_scope().alias("scope"))
    return (
        users_df.join(scope_totals_df, "scope", "left")
        .fillna(0)
        .select(
            "user_id",
            "accounts",
            "cases",
            "deals",
            "telemetry_rows",
            F.col("open_amount").cast("decimal(28,2)"),
        )
    )


def _user_scope() -> Column:
    role = F.substring_index("role_name", " ", 1)
    return (
        F.when(role.isin(*TEAM_ROLES), format_template("user:{user_id}"))
        .when(role == "MGR", format_template("territory:{territory}"))
        .when(role == "RVP", format_template("region:{region}"))
        .when(role == "OPS", GLOBAL_SCOPE)
    )


def _account_scopes() -> Column:
    user_scopes = [
        format_template("user:{id}", id=F.col(f"{role.lower()}_user_id"))
        for role in TEAM_ROLES
    ]
    geo_scopes = [
        format_template("territory:{territory}"),
        format_template("region:{region}"),
    ]
    return F.array_distinct(F.array_compact(F.array(*user_scopes, *geo_scopes)))


def _visible_accounts(tables: Tables, user_id: str) -> DataFrame | None:
    """Return the user's accounts, or None if unrestricted. Unknown users or roles get no rows."""
    user_row = (
        tables.sales_users.where(F.col("user_id") == user_id)
        .select(_user_scope())
        .first()
    )
    scope = user_row[0] if user_row else None
    if scope == GLOBAL_SCOPE:
        return None
    return tables.accounts.where(
        F.array_contains(_account_scopes(), F.lit(scope).cast("string"))
    )


def _filter_by_accounts(df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    return lookup_join(
        df, accounts_df.select("account_id"), "account_id", "semi"
    ).select(*df.columns)
