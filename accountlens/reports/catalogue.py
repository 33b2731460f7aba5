"""The catalogue of standard reports and the job that publishes them."""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.concurrency import run_concurrently
from accountlens.config import DEFAULT_AS_OF
from accountlens.jobs import Job, parameters
from accountlens.operators.ranking import top_n
from accountlens.reports import (
    account_health,
    attacks,
    case_volume,
    customer_effort,
    escalations,
    growth,
    install_base,
    products,
    revenue,
    segments,
    service_levels,
    signals,
    usage,
)
from accountlens.sources.literals import create_literal_df
from accountlens.sources.scratch import materialize, releases_scratch
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, open_tables

CATALOGUE_INDEX = "catalogue_index"
_INDEX_SCHEMA = (
    "report string, topic string, as_of date, row_count bigint, columns string"
)


@dataclass(frozen=True)
class Report:
    """A report definition: a job's full result, or a subset published under its own ``title``.

    The result is filtered by ``where`` and projected to ``columns``. If ``leading`` is set, only
    the top ``limit`` rows are kept, ordered by that column descending.
    """

    job: Job
    title: str | None = None
    columns: Sequence[str] = ("*",)
    where: str = "true"
    leading: str | None = None
    limit: int = 0

    @property
    def name(self) -> str:
        """The name of the report's output table."""
        return self.title or self.job.__name__

    def excerpt(self, df: DataFrame) -> DataFrame:
        """Apply the report's filter, projection and optional top-N limit to a job result."""
        selected_df = df.where(self.where).select(*self.columns)
        if self.leading is None:
            return selected_df
        return top_n(
            selected_df,
            self.limit,
            F.desc(self.leading),
            *map(F.asc_nulls_last, selected_df.columns)
        )


CATALOGUE = {
    "canonical": [
        Report(signals.signal_open_cases),
        Report(account_health.account_risk_scorecard),
        Report(service_levels.sla_by_priority),
        Report(case_volume.monthly_case_trend),
        Report(products.product_reliability_scorecard),
    ],
    "case volume": [
        Report(case_volume.executive_support_kpis),
        Report(case_volume.active_cases_by_priority),
        Report(case_volume.cases_by_area),
        Report(case_volume.cases_per_month),
        Report(case_volume.monthly_case_growth),
        Report(case_volume.weekday_case_load),
        Report(case_volume.backlog_ageing),
    ],
    "service levels": [
        Report(service_levels.overall_sla_compliance),
        Report(service_levels.service_level_load),
        Report(
            service_levels.service_level_load,
            "breach_rate_by_service_level",
            ["service_level", "total_cases", "sla_breaches", "breach_pct"],
        ),
        Report(service_levels.response_targets_by_priority),
        Report(
            service_levels.response_targets_by_priority,
            "first_response_by_priority",
            ["priority", "avg_response_min"],
        ),
        Report(service_levels.first_response_by_region),
        Report(
            service_levels.case_durations_by_product,
            "resolution_hours_by_product",
            ["product_name", "avg_resolution_hours"],
        ),
        Report(
            service_levels.case_durations_by_product,
            "close_hours_by_product",
            ["product_name", "avg_close_hours", "total_cases"],
        ),
        Report(
            service_levels.case_durations_by_product,
            "closed_cases_by_product",
            ["product_name", "avg_close_hours", "closed_cases"],
            where="closed_cases > 0",
        ),
        Report(service_levels.close_time_percentiles),
    ],
    "escalations": [
        Report(escalations.stale_severe_cases),
        Report(escalations.slow_critical_responses),
        Report(escalations.escalated_cases),
    ],
    "products": [
        Report(products.product_severity_mix),
        Report(products.security_cases_by_product),
        Report(products.cases_by_delivery_model),
        Report(products.case_drivers),
        Report(products.busiest_product_areas),
    ],
    "segments": [
        Report(segments.regional_support_scorecard),
        Report(segments.severity_by_industry),
        Report(segments.territory_support_load),
        Report(segments.team_workload),
        Report(segments.engineer_workload),
    ],
    "customer effort": [
        Report(
            customer_effort.customer_effort_by_account,
            "most_reprioritised_accounts",
            leading="priority_changes",
            limit=20,
        ),
        Report(customer_effort.repeat_callers),
        Report(customer_effort.lowest_one_day_resolution),
        Report(customer_effort.largest_account_backlogs),
        Report(
            customer_effort.largest_account_backlogs,
            "top_accounts_by_open_cases",
            ["rank", "account_id", "account_name", "open_cases"],
        ),
    ],
    "account health": [
        Report(account_health.account_health_watchlist),
        Report(account_health.churn_risk_indicators),
        Report(account_health.busiest_account_lifecycles),
    ],
    "revenue": [
        Report(
            revenue.open_cases_with_open_deals,
            "most_endangered_deals",
            leading="open_cases",
            limit=15,
        ),
        Report(
            revenue.revenue_at_risk,
            "most_revenue_at_risk",
            leading="open_cases",
            limit=15,
        ),
        Report(
            revenue.support_cost_vs_arr,
            "costliest_accounts",
            leading="cost_pct_of_arr",
            limit=20,
        ),
        Report(revenue.busiest_paying_accounts),
        Report(revenue.returns_vs_lost_deals),
        Report(revenue.renewal_win_rate_by_p1),
        Report(
            growth.appliance_accounts_without_cloud,
            "best_cloud_leads",
            leading="appliance_cases",
            limit=15,
        ),
    ],
    "install base": [
        Report(install_base.cases_per_asset_top),
        Report(install_base.rma_rate_by_platform),
        Report(
            install_base.version_case_rates,
            "most_troubled_versions",
            leading="case_rate_pct",
            limit=15,
        ),
        Report(install_base.appliance_cases_by_version),
        Report(install_base.returns_by_symptom),
        Report(
            install_base.service_coverage_and_returns,
            "units_by_contract_status",
            ["support_status", "asset_rows", "account_count"],
        ),
        Report(
            install_base.service_coverage_and_returns,
            "returns_by_contract_status",
            ["support_status", "rma_count"],
            where="rma_count > 0",
        ),
        Report(install_base.expiring_service_open_cases),
    ],
    "telemetry": [
        Report(signals.account_dominant_signal),
        Report(signals.accounts_per_signal),
        Report(
            partial(signals.signal_open_cases, all_gauges=True),
            "open_cases_with_all_gauges",
        ),
        Report(usage.heavy_users_without_cases),
        Report(usage.waf_use_vs_security_cases),
        Report(usage.entitlement_pressure),
        Report(usage.telemetry_gaps),
        Report(attacks.bot_block_anomalies),
        Report(attacks.bot_blocks_vs_cases),
        Report(attacks.largest_spikes_near_attack_cases),
    ],
}


@releases_scratch
def analyst_catalogue_run(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write each of the five canonical and 63 analyst reports to a table named after it.

    Returns ``catalogue_index``, which lists the tables written. Jobs run concurrently, and a job
    shared by several reports runs only once.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    reports_by_job = defaultdict(list)
    for topic, reports in CATALOGUE.items():
        for report in reports:
            reports_by_job[report.job].append((topic, report))

    def publish_report(topic: str, report: Report, result_df: DataFrame) -> dict:
        written_df = store.replace(report.name, report.excerpt(result_df))
        entry = {"report": report.name, "topic": topic, "as_of": as_of}
        return {
            **entry,
            "row_count": written_df.count(),
            "columns": ", ".join(written_df.columns),
        }

    def run_and_publish(job: Job) -> list[dict]:
        result_df = job(
            spark, tables, **({"as_of": as_of} if "as_of" in parameters(job) else {})
        )
        if len(reports_by_job[job]) > 1:
            result_df = materialize(result_df)
        return [
            publish_report(topic, report, result_df)
            for topic, report in reports_by_job[job]
        ]

    entries = [
        entry
        for job_entries in run_concurrently(spark, run_and_publish, reports_by_job)
        for entry in job_entries
    ]
    return store.replace(
        CATALOGUE_INDEX, create_literal_df(spark, entries, _INDEX_SCHEMA)
    )
