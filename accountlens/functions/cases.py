"""Business rules and standard aggregate expressions for ``support_cases``.

Strings are compared without normalization: a status of ``"Closed "`` does not match ``"Closed"``.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountlens.functions.columns import recode
from accountlens.functions.timing import (
    days_between,
    hours_between,
    in_last_days,
    start_of_day,
    minutes_between,
    coalesce_as_of,
)

CRITICAL = "P1 - Critical"
HIGH = "P2 - High"
MEDIUM = "P3 - Medium"
LOW = "P4 - Low"
ACTIVE_STATUSES = ("Open", "In Progress")
FINISHED_STATUSES = ("Resolved", "Closed")
APPLIANCE_SKU_PREFIX = "APL-"

# First response and resolution SLA targets in minutes, by priority.
RESPONSE_SLA_MINUTES = {CRITICAL: 30, HIGH: 120, MEDIUM: 480, LOW: 1440}
RESOLUTION_SLA_MINUTES = {CRITICAL: 240, HIGH: 480, MEDIUM: 1440, LOW: 2880}


def is_open() -> Column:
    """Whether the case is open: any non-null status other than Resolved or Closed."""
    return ~F.col("status").isin(*FINISHED_STATUSES)


def is_active() -> Column:
    """Whether the case is awaiting support. Excludes open cases waiting on the customer."""
    return F.col("status").isin(*ACTIVE_STATUSES)


def is_critical() -> Column:
    """Whether the case priority is P1."""
    return F.col("priority") == CRITICAL


def is_high_or_critical() -> Column:
    """Whether the case priority is P1 or P2."""
    return F.col("priority").isin(CRITICAL, HIGH)


def was_escalated() -> Column:
    """Whether the case was escalated from P3 or P4 to P1 or P2."""
    return is_high_or_critical() & F.col("initial_priority").isin(MEDIUM, LOW)


def is_hardware_return() -> Column:
    """Whether the case generates an RMA order, which is true of all hardware cases."""
    return F.col("area") == "Hardware"


def is_security() -> Column:
    """Whether the case belongs to the security area."""
    return F.col("area") == "Security"


def is_appliance_case() -> Column:
    """Whether the case is for a product in the appliance family."""
    return F.col("sku").startswith(APPLIANCE_SKU_PREFIX)


def created_in_last_days(days: int, as_of: date) -> Column:
    """Whether the case was created within the lookback window."""
    return in_last_days("created_at", days, as_of)


def response_minutes() -> Column:
    """Minutes from opening to first response."""
    return minutes_between("opened_at", "first_response_at")


def resolution_minutes() -> Column:
    """Minutes from opening to resolution."""
    return minutes_between("opened_at", "resolved_at")


def close_minutes() -> Column:
    """Minutes from opening to closing."""
    return minutes_between("opened_at", "closed_at")


def resolution_clock_hours() -> Column:
    """Hours from opening to resolution, with both timestamps truncated to the hour."""
    return hours_between("opened_at", "resolved_at")


def hours_to_resolution_or_now(as_of: date) -> Column:
    """Hours from opening to resolution, or to ``as_of`` if the case is unresolved."""
    return hours_between("opened_at", coalesce_as_of("resolved_at", as_of))


def hours_since_opened(as_of: date) -> Column:
    """Hours from opening to ``as_of``, regardless of status."""
    return hours_between("opened_at", start_of_day(as_of))


def days_open(as_of: date) -> Column:
    """Days from opening to closing, or to ``as_of`` if the case is not closed."""
    return days_between("opened_at", coalesce_as_of("closed_at", as_of))


def sla_delta_minutes() -> Column:
    """Resolution time minus the SLA target, in minutes. Unknown priorities use the P4 target."""
    sla_minutes = recode(
        "priority", RESOLUTION_SLA_MINUTES, default=RESOLUTION_SLA_MINUTES[LOW]
    )
    return resolution_minutes() - sla_minutes


def is_sla_breach() -> Column:
    """Whether the case breached its resolution SLA; null if the resolution time is null."""
    return sla_delta_minutes() > 0


def resolved_within_day() -> Column:
    """Whether the case was resolved within 24 hours; null if the resolution time is null."""
    return resolution_minutes() <= 24 * 60


def responded_within_hour() -> Column:
    """Whether the first response came within an hour; null if the response time is null."""
    return response_minutes() <= 60


def met_response_sla() -> Column:
    """Whether the first response met its SLA; null if the response time or priority is unknown."""
    return response_minutes() <= recode("priority", RESPONSE_SLA_MINUTES)


def total_cases() -> Column:
    """Count of all cases."""
    return F.count("*").alias("total_cases")


def open_cases() -> Column:
    """Count of open cases, as defined by :func:`is_open`."""
    return F.count_if(is_open()).alias("open_cases")


def high_cases() -> Column:
    """Count of P1 and P2 cases."""
    return F.count_if(is_high_or_critical()).alias("high_cases")


def open_high_cases() -> Column:
    """Count of open P1 and P2 cases."""
    return F.count_if(is_open() & is_high_or_critical()).alias("open_high_cases")


def p1_cases() -> Column:
    """Count of P1 cases."""
    return F.count_if(is_critical()).alias("p1_cases")


def sla_breaches() -> Column:
    """Count of cases that breached their resolution SLA."""
    return F.count_if(is_sla_breach()).alias("sla_breaches")


def affected_accounts() -> Column:
    """Count of distinct accounts with cases."""
    return F.count_distinct("account_id").alias("affected_accounts")


def avg_response_min() -> Column:
    """Average time to first response, in minutes."""
    return F.avg(response_minutes()).alias("avg_response_min")


def avg_resolution_hours() -> Column:
    """Average time to resolution, in hours."""
    return (F.avg(resolution_minutes()) / 60).alias("avg_resolution_hours")


def avg_close_hours() -> Column:
    """Average time to close, in hours."""
    return (F.avg(close_minutes()) / 60).alias("avg_close_hours")


def avg_days_open(as_of: date) -> Column:
    """Average days open, measured up to ``as_of`` for cases that are not closed."""
    return F.avg(days_open(as_of)).alias("avg_days_open")
