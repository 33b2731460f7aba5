"""Telemetry signals: gauge thresholds that predict support cases for a product category."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountlens.functions.columns import ColumnOrName, case_when

GAUGES = ("bot_txn", "waf", "endpoints", "http_lb", "dns_zones", "tcp_lb", "sites")
FLAT_SLOPE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SignalRule:
    """A ``gauge`` mean above ``threshold`` predicts cases for SKUs ending in ``sku_suffix``."""

    signal: str
    gauge: str
    threshold: float
    sku_suffix: str

    def mean(self) -> Column:
        """Return the :func:`gauge_means` output column for this rule's gauge."""
        return F.col(f"avg_{self.gauge}")

    def is_elevated(self) -> Column:
        """Check whether the mean is strictly above the threshold; null if there are no readings."""
        return self.mean() > self.threshold


# Signals in order of precedence, each with its gauge, threshold and product category.
SIGNAL_RULES = (
    SignalRule("bot-defense", "bot_txn", 300_000, "-BOT"),
    SignalRule("waf", "waf", 25, "-WAF"),
    SignalRule("capacity", "endpoints", 150, "-MESH"),
    SignalRule("load-balancer", "http_lb", 40, "-LB"),
    SignalRule("dns", "dns_zones", 7, "-DNS"),
)
FALLBACK_SIGNAL = "load-balancer"
SIGNAL_GAUGES = tuple(rule.gauge for rule in SIGNAL_RULES)
SIGNAL_MEAN_COLUMNS = tuple(f"avg_{gauge}" for gauge in SIGNAL_GAUGES)


def get_signal_rule(signal: str) -> SignalRule:
    """Return the default rule for a signal."""
    for rule in SIGNAL_RULES:
        if rule.signal == signal:
            return rule
    raise ValueError(f"unknown signal {signal!r}")


def build_signal_rules(
    thresholds: Mapping[str, float] | None = None,
) -> tuple[SignalRule, ...]:
    """Return the default rules with any per-signal overrides from ``thresholds`` applied."""
    overrides = {
        signal: replace(get_signal_rule(signal), threshold=threshold)
        for signal, threshold in (thresholds or {}).items()
    }
    return tuple(overrides.get(rule.signal, rule) for rule in SIGNAL_RULES)


def gauge_means(gauges: Iterable[str] = SIGNAL_GAUGES) -> list[Column]:
    """Build an ``avg_<gauge>`` aggregate for each gauge."""
    return [F.avg(gauge).alias(f"avg_{gauge}") for gauge in gauges]


def daily_slope(gauge: ColumnOrName) -> Column:
    """Aggregate a gauge into its least-squares slope per day; 0 if flat or undefined."""
    day = F.unix_date("observation_date")
    slope = F.regr_slope(gauge, day)
    # Two distinct days give a sum of squares of at least 0.5. Anything less is floating-point error
    # from merging partial aggregates of a single day, and dividing by it would give a huge slope.
    spans_multiple_days = F.regr_sxx(gauge, day) > 0.25
    return F.when(
        spans_multiple_days & (F.abs(slope) > FLAT_SLOPE_TOLERANCE), slope
    ).otherwise(0.0)


def elevated_signal(rules: Sequence[SignalRule] = SIGNAL_RULES) -> Column:
    """Return the first signal whose mean is elevated, or null if there is none."""
    return case_when((rule.is_elevated(), rule.signal) for rule in rules)


def elevated_mean(rules: Sequence[SignalRule] = SIGNAL_RULES) -> Column:
    """Return the gauge mean for the signal selected by :func:`elevated_signal`."""
    return case_when((rule.is_elevated(), rule.mean()) for rule in rules)


def dominant_signal(rules: Sequence[SignalRule] = SIGNAL_RULES) -> Column:
    """Return the first elevated signal, defaulting to load balancing if none is elevated."""
    return F.coalesce(elevated_signal(rules), F.lit(FALLBACK_SIGNAL))


def case_category() -> Column:
    """Map a support case's SKU to the signal that predicts it, or null if there is none."""
    return case_when(
        (F.col("sku").endswith(rule.sku_suffix), rule.signal) for rule in SIGNAL_RULES
    )
