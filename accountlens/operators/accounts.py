"""Account lookups and per-account aggregations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.operators.joins import lookup_join
from accountlens.sources.tables import Tables


def aggregate_per_account(df: DataFrame, *aggs: Column) -> DataFrame:
    """Compute the given aggregates for each non-null ``account_id``."""
    return df.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(*aggs)


def count_per_account(df: DataFrame, name: str) -> DataFrame:
    """Count the rows for each non-null ``account_id``, as the column ``name``."""
    return aggregate_per_account(df, F.count("*").alias(name))


def select_accounts(tables: Tables, *columns: str) -> DataFrame:
    """Select every account's ID and name, plus any additional columns."""
    return tables.accounts.select("account_id", "account_name", *columns)


def with_account(df: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Left join the given account columns, which are null for unmatched rows."""
    return lookup_join(df, tables.accounts.select("account_id", *columns), "account_id")


def with_known_account(df: DataFrame, tables: Tables, *columns: str) -> DataFrame:
    """Inner join the given account columns, dropping rows with no matching account."""
    return lookup_join(
        df, tables.accounts.select("account_id", *columns), "account_id", "inner"
    )


def with_staff_names(
    df: DataFrame, tables: Tables, *roles: str, how: str = "left"
) -> DataFrame:
    """Add ``<role>_name`` for each ``<role>_user_id``, where a role is ``ae``, ``se`` and so on."""
    for role in roles:
        staff = tables.sales_users.select(
            F.col("user_id").alias(f"{role}_user_id"),
            F.col("full_name").alias(f"{role}_name"),
        )
        df = lookup_join(df, staff, f"{role}_user_id", how)
    return df


def covered_accounts(tables: Tables) -> DataFrame:
    """Return the accounts covered by a sales team, i.e. those with a territory."""
    return tables.accounts.where(F.col("territory").isNotNull())


def owned_skus(tables: Tables) -> DataFrame:
    """Return the distinct ``account_id`` and ``sku`` pairs across all deal lines, won or not."""
    return tables.opportunity_lines.select("account_id", "sku").dropna().distinct()


def subscription_health(tables: Tables) -> DataFrame:
    """Each account's highest ``utilization_pct`` and alphabetically last ``consumption_pattern``.

    An account's subscriptions can disagree; this is the agreed way to reduce them to one rating.
    """
    return aggregate_per_account(
        tables.tenant_subscriptions,
        F.max("consumption_pattern").alias("consumption_pattern"),
        F.max("utilization_pct").alias("utilization_pct"),
    )
