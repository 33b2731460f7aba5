"""Defaults shared by all jobs."""

from datetime import date

# Date of the source export. Jobs use midnight on this date instead of the system clock, so reruns
# are reproducible. Lookback windows start at a fixed offset before it and have no upper bound.
DEFAULT_AS_OF = date(2026, 7, 1)

# Lookback windows, in days.
SIGNAL_LOOKBACK_DAYS = 60
QUARTER_DAYS = 90
HALF_YEAR_DAYS = 180

# Random seed for all splits and models.
SEED = 42
