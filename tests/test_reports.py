"""Test report behaviour the equivalent SQL does not cover: parameters, estimates, the catalogue."""

from datetime import date, datetime, timedelta
from inspect import isfunction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from accountlens import Tables, TableStore
from accountlens.config import DEFAULT_AS_OF
from accountlens.jobs import load_equivalent_sql
from accountlens.reports import alerts, case_volume, install_base, signals, usage
from accountlens.reports.catalogue import CATALOGUE, analyst_catalogue_run
from accountlens.reports.service_levels import close_time_percentiles
from tests.comparing import assert_matches_sql, assert_same_rows, column, run_sql


def test_signal_open_cases_accepts_as_of_date_window_and_thresholds(spark, make_source):
    def make_reading(day, waf):
        metadata = {"tenant_id": "t", "loaded_at": datetime(2026, 2, 1)}
        return {
            **metadata,
            "account_id": 1,
            "observation_date": date(2026, 1, day),
            "waf": waf,
        }

    source = make_source(
        telemetry_daily=[make_reading(1, 50), make_reading(20, 10)],
        support_cases=[{"case_id": 1, "account_id": 1, "status": "Open"}],
    )

    def collect_signals(**options):
        report_df = signals.signal_open_cases(spark, source, **options)
        return report_df.select("dominant_signal", "avg_waf").collect()

    as_of = date(2026, 1, 30)
    assert collect_signals() == []
    assert collect_signals(as_of=as_of) == [("waf", 30)]
    assert collect_signals(as_of=as_of, days=10) == [("load-balancer", 10)]
    assert collect_signals(as_of=as_of, days=10, thresholds={"waf": 9}) == [("waf", 10)]


@pytest.mark.parametrize(
    "report",
    [
        signals.account_dominant_signal,
        case_volume.backlog_ageing,
        alerts.signal_threshold_tuning,
        install_base.service_coverage_and_returns,
    ],
)
def test_result_is_unchanged_when_data_and_as_of_date_shift_together(
    spark, tiny_dir, report
):
    tables = Tables.in_folder(spark, tiny_dir)

    def shift_dates(name):
        shifted_cols = {
            col_name: F.col(col_name) + F.expr("INTERVAL 100 DAYS")
            for col_name, dtype in tables[name].dtypes
            if dtype in ("date", "timestamp_ntz")
        }
        return tables[name].withColumns(shifted_cols)

    result_df = report(
        spark, Tables(shift_dates), as_of=DEFAULT_AS_OF + timedelta(days=100)
    )
    assert_matches_sql(result_df, tiny_dir, load_equivalent_sql(report))


def test_approximate_percentiles_have_rank_error_within_one_percent(spark, rough_dir):
    sql = "SELECT date_diff('minute', opened_at, closed_at) AS m FROM support_cases WHERE m = m"
    minutes = [row[0] for row in run_sql(rough_dir, sql)[1]]
    estimates = close_time_percentiles(spark, rough_dir).collect()
    assert [row.percentile for row in estimates] == [50, 75, 90, 95]
    for percentile, estimate, case_count in estimates:
        assert case_count == len(minutes)
        assert (
            100 * sum(value <= estimate for value in minutes) / case_count
            >= percentile - 1
        )
        assert (
            100 * sum(value < estimate for value in minutes) / case_count
            <= percentile + 1
        )


def test_percentiles_include_negative_and_tied_durations_but_not_nulls(
    spark, make_source
):
    opened_at = datetime(2026, 1, 1)
    close_times = [
        opened_at + timedelta(minutes=m) for m in [-5] * 11 + [7] * 5 + [900] * 4
    ] + [None]
    cases = [
        {"case_id": case_id, "opened_at": opened_at, "closed_at": closed_at}
        for case_id, closed_at in enumerate(close_times)
    ]
    estimates = close_time_percentiles(
        spark, make_source(support_cases=cases)
    ).collect()
    assert estimates == [(50, -5, 20), (75, 7, 20), (90, 900, 20), (95, 900, 20)]


def test_fixed_size_reports_return_rows_for_empty_tables(spark, make_source):
    source = make_source()
    assert close_time_percentiles(spark, source).collect()[0] == (50, None, 0)
    assert case_volume.executive_support_kpis(spark, source).collect() == [
        (0, 0, 0, None)
    ]
    assert (
        alerts.alert_feedback_rates(spark, source).where("detections = 0").count() == 5
    )
    best_df = alerts.signal_threshold_tuning(spark, source).where("is_best")
    assert list(column(best_df, "threshold_pct", by="signal").values()) == [50] * 5


def test_catalogue_writes_every_report_for_the_as_of_date(spark, tiny_dir, tmp_path):
    as_of = date(2026, 7, 20)
    index_df = analyst_catalogue_run(spark, tiny_dir, tmp_path, as_of=as_of)
    row_counts = column(index_df, "row_count", by="report")
    assert (len(row_counts), len(CATALOGUE["canonical"])) == (68, 5)
    assert row_counts == {
        name: len(pq.read_table(tmp_path / name)) for name in row_counts
    }

    store = TableStore(spark, tmp_path)
    gaps = usage.telemetry_gaps(spark, tiny_dir, as_of=as_of).collect()
    assert len(gaps) > usage.telemetry_gaps(spark, tiny_dir).count()
    assert_same_rows(store.read("telemetry_gaps").collect(), gaps)
