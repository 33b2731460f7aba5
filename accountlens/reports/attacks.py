"""Reports on malicious traffic and related security cases."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.numbers import zero_if_null, sum_if
from accountlens.operators.accounts import (
    count_per_account,
    select_accounts,
    aggregate_per_account,
)
from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import top_n
from accountlens.operators.telemetry import tenant_day_traffic, with_block_rate
from accountlens.sources.tables import Source, Tables, open_tables

BOT_SUB_AREA = "Bot Management"
ATTACK_SUB_AREAS = ("DDoS", "WAF Policy", BOT_SUB_AREA)


def bot_block_anomalies(
    spark: SparkSession, source: Source, *, limit: int = 20
) -> DataFrame:
    """Return the top tenant-days on which more than half of the screened traffic was blocked.

    A block rate this high suggests an attack or an overly aggressive rule. Days are ranked by
    blocked request count.
    """
    daily_traffic_df = with_block_rate(
        tenant_day_traffic(open_tables(spark, source).bot_traffic)
    )
    anomalies_df = daily_traffic_df.where("is_anomaly").select(
        "tenant_id", "event_date", "blocked", "allowed", "block_rate_pct"
    )
    return top_n(anomalies_df, limit, F.desc("blocked"), "tenant_id", "event_date")


def bot_blocks_vs_cases(spark: SparkSession, source: Source) -> DataFrame:
    """Return blocked request and bot case counts per account.

    High values for both suggest false positives. A tenant shared by two accounts is counted in
    full for each.
    """
    tables = open_tables(spark, source)
    bot_cases_df = tables.support_cases.where(F.col("sub_area") == BOT_SUB_AREA)
    tenant_accounts_df = tables.tenant_subscriptions.select(
        "tenant_id", "account_id"
    ).distinct()
    block_counts_df = aggregate_per_account(
        lookup_join(
            tenant_accounts_df,
            count_blocked_requests_by_tenant(tables),
            "tenant_id",
            "inner",
        ),
        F.sum("blocks").alias("total_blocks"),
    )
    return (
        select_accounts(tables)
        .join(count_per_account(bot_cases_df, "bot_cases"), "account_id")
        .join(block_counts_df, "account_id")
    )


def count_blocked_requests_by_tenant(tables: Tables) -> DataFrame:
    """Count the blocked requests for every tenant with screened traffic."""
    return tables.bot_traffic.groupBy("tenant_id").agg(
        zero_if_null(sum_if(F.col("action_type") == "block", "txn_count")).alias(
            "blocks"
        )
    )


def security_cases_near_telemetry(spark: SparkSession, source: Source) -> DataFrame:
    """Return each attack case with its account's peak telemetry within a day of case creation.

    Both sides are reduced to account-day grain before the join to avoid fan-out between cases and
    telemetry rows.
    """
    tables = open_tables(spark, source)
    daily_telemetry_df = tables.telemetry_daily.groupBy(
        "account_id", "observation_date"
    ).agg(
        F.count("*").alias("rows"),
        F.max("bot_txn").alias("bot_txn"),
        F.max("waf").alias("waf"),
    )
    peak_sort_key = F.when(
        F.col("bot_txn").isNotNull(),
        F.struct("bot_txn", -F.unix_date("observation_date")),
    )
    peaks_df = (
        _attack_window_dates(tables)
        .join(daily_telemetry_df, ["account_id", "observation_date"])
        .groupBy("account_id", "account_name", "case_date")
        .agg(
            F.sum("rows").alias("near_rows"),
            F.max("bot_txn").alias("peak_bot_txn"),
            F.max("waf").alias("peak_waf"),
            F.max_by("observation_date", peak_sort_key).alias("peak_date"),
        )
    )
    return lookup_join(
        _attack_cases(tables), peaks_df, ["account_id", "case_date"], "inner"
    ).select(
        "case_id",
        "case_num",
        "account_name",
        "created_at",
        "near_rows",
        "peak_bot_txn",
        "peak_waf",
        "peak_date",
    )


def largest_spikes_near_attack_cases(
    spark: SparkSession, source: Source, *, limit: int = 20
) -> DataFrame:
    """Return the top pairs of attack case and telemetry row within a day, ranked by bot traffic.

    The top N pairs can only contain the top N telemetry rows, so the limit is applied before
    joining to cases.
    """
    tables = open_tables(spark, source)
    join_keys = ["account_id", "observation_date"]
    sort_order = [F.desc("bot_txn"), F.desc("waf"), *join_keys]
    window_dates_df = _attack_window_dates(tables).drop("case_date").distinct()
    telemetry_df = tables.telemetry_daily.select(*join_keys, "waf", "bot_txn")
    spikes_df = (
        lookup_join(telemetry_df, window_dates_df, join_keys, "inner")
        .orderBy(*sort_order)
        .limit(limit)
    )
    spikes_df = spikes_df.withColumn(
        "case_date", _explode_adjacent_days("observation_date")
    )
    pairs_df = _attack_cases(tables).join(
        F.broadcast(spikes_df), ["account_id", "case_date"]
    )
    return top_n(pairs_df.drop("case_date"), limit, *sort_order, "case_id")


def _attack_cases(tables: Tables) -> DataFrame:
    return tables.support_cases.where(F.col("sub_area").isin(*ATTACK_SUB_AREAS)).select(
        "case_id",
        "case_num",
        "account_id",
        "created_at",
        F.col("created_at").cast("date").alias("case_date"),
    )


def _attack_window_dates(tables: Tables) -> DataFrame:
    """Expand each known account's attack case dates into a three-day observation window."""
    case_dates_df = (
        _attack_cases(tables).select("account_id", "case_date").dropna().distinct()
    )
    return case_dates_df.join(select_accounts(tables), "account_id").withColumn(
        "observation_date", _explode_adjacent_days("case_date")
    )


def _explode_adjacent_days(date_col: str) -> Column:
    return F.explode(
        F.array(F.date_sub(date_col, 1), date_col, F.date_add(date_col, 1))
    )
