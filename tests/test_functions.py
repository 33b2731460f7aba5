"""Tests for the column expression helpers."""

import hashlib
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from accountlens.functions import numbers, signals, text, timing
from accountlens.functions.columns import explode_matching_labels, recode
from accountlens.sources.literals import create_literal_df
from tests.comparing import settings


@pytest.fixture
def evaluate(spark):
    return lambda expression: spark.range(1).select(expression).first()[0]


def at(timestamp):
    return F.lit(timestamp).cast("timestamp_ntz")


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
@pytest.mark.parametrize(
    ("start", "end", "minutes", "hours"),
    [
        ("2026-01-05 10:00:59.9", "2026-01-05 10:01:00", 1, 0),
        ("2026-01-05 10:59:00", "2026-01-05 12:01:00", 62, 2),
        ("2026-01-05 10:00:01", "2026-01-05 09:59:59", -1, -1),
        ("2026-03-08 01:30:00", "2026-03-08 03:30:00", 120, 2),
        ("1969-12-31 23:59:30", "1970-01-01 00:00:30", 1, 1),
    ],
)
def test_durations_count_boundaries_in_any_timezone(
    spark, evaluate, zone, start, end, minutes, hours
):
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert evaluate(timing.minutes_between(at(start), at(end))) == minutes
        assert evaluate(timing.hours_between(at(start), at(end))) == hours


def test_lookback_window_starts_at_midnight(evaluate):
    as_of = date(2026, 3, 31)
    assert evaluate(timing.in_last_days(at("2026-03-21 00:00:00"), 10, as_of))
    assert not evaluate(
        timing.in_last_days(at("2026-03-20 23:59:59.999999"), 10, as_of)
    )
    assert evaluate(timing.in_last_months(at("2026-02-28 00:00:00"), 1, as_of))


def test_division_by_zero_is_null(evaluate):
    assert evaluate(numbers.percent(F.lit(1), F.lit(0))) is None
    assert evaluate(numbers.percent(F.lit(1), F.lit(8))) == 12.5


def test_serial_code_pads_without_truncating(evaluate):
    assert evaluate(text.format_serial_code("QT", F.lit(42), 4)) == "QT0042"
    assert evaluate(text.format_serial_code("QT", F.lit(123456), 4)) == "QT123456"


@pytest.mark.parametrize(
    ("amount", "printed"),
    [("2.50", "$2"), ("3.50", "$4"), ("1234567.51", "$1,234,568"), ("-0.40", "$0")],
)
def test_format_dollars_rounds_half_to_even(evaluate, amount, printed):
    assert evaluate(text.format_dollars(F.lit(Decimal(amount)))) == printed


def test_template_formatters_differ_only_in_null_handling(evaluate):
    fields = {"a": F.lit(1), "b": F.lit(None)}
    assert evaluate(text.format_template("<{a}|{b}>", **fields)) is None
    assert evaluate(text.format_template_null_safe("<{a}|{b}>", **fields)) == "<1|>"


def test_hash_bucket_is_reproducible_outside_spark(evaluate):
    expected = int(hashlib.md5("Zoë 7".encode()).hexdigest()[:8], 16) % 1000
    assert evaluate(text.hash_bucket(F.lit("Zoë 7"), 1000)) == expected


def test_recode_returns_default_for_null(evaluate):
    assert evaluate(recode(F.lit(None).cast("string"), {"a": 1}, default=9)) == 9


def test_labels_skip_false_and_null_conditions(spark):
    conditions = {
        "yes": F.lit(True),
        "no": F.lit(False),
        "unknown": F.lit(None).cast("boolean"),
    }
    assert spark.range(1).select(explode_matching_labels(conditions)).collect() == [
        ("yes",)
    ]


@pytest.mark.parametrize(
    ("means", "elevated", "dominant"),
    [
        (
            {"avg_bot_txn": 300_000, "avg_waf": 25, "avg_dns_zones": 7},
            None,
            "load-balancer",
        ),
        ({"avg_waf": 25.01, "avg_dns_zones": 100}, "waf", "waf"),
        ({"avg_dns_zones": 7.5}, "dns", "dns"),
        ({}, None, "load-balancer"),
    ],
)
def test_selects_first_signal_strictly_above_threshold(
    spark, means, elevated, dominant
):
    schema = ", ".join(f"{name} double" for name in signals.SIGNAL_MEAN_COLUMNS)
    account_df = create_literal_df(spark, [means], schema)
    result = account_df.select(
        signals.elevated_signal(), signals.dominant_signal()
    ).first()
    assert result == (elevated, dominant)


def test_rejects_threshold_for_unknown_signal():
    with pytest.raises(ValueError, match="unknown signal"):
        signals.build_signal_rules({"firewall": 3})


def test_single_day_slope_is_zero_regardless_of_partitioning(spark):
    day = F.lit(date(2026, 6, 3)).alias("observation_date")
    readings_df = spark.range(0, 49 * 7, numPartitions=7).select(day, "id")
    assert readings_df.agg(signals.daily_slope("id")).first()[0] == 0
