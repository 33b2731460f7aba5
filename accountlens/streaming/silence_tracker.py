"""Per-tenant streaming state for silence detection, stored as a bitmap of reported days."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState

from accountlens.streaming.timeline import DAY_MILLIS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Dates are stored as days since the Unix epoch.
STATE_SCHEMA = "first_day int, reported binary, judged_on int"
CHANGE_SCHEMA = """
    tenant_id string, last_day int, return_day int, is_withdrawn boolean, is_new_alert boolean
"""
_CHANGE_COLUMNS = [field.split()[0] for field in CHANGE_SCHEMA.split(",")]

# Maps the last reported day before a silence to (day reporting resumed or None, is_alert).
Episodes = dict[int, tuple[int | None, bool]]


@dataclass(frozen=True)
class SilenceTracker:
    """Emits changes to a tenant's silence episodes as ``days`` arrive or the watermark advances."""

    max_silent_days: int

    def update(
        self, key: tuple[str], batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Update state for ``applyInPandasWithState`` and set a timeout for the next transition."""
        first_day, stored_bitmap, last_evaluated_day = state.getOption or (0, b"", 0)
        stored_days = first_day + np.flatnonzero(
            np.unpackbits(np.frombuffer(stored_bitmap, np.uint8))
        )
        days = stored_days
        for batch in filter(len, batches):
            if not state.hasTimedOut:
                days = np.union1d(days, np.concatenate(batch["days"].to_list()))
        today = state.getCurrentWatermarkMs() // DAY_MILLIS

        bitmap = np.packbits(np.bincount(days - days[0]))
        state.update((int(days[0]), bitmap.tobytes(), today))
        transition_days = [
            int(days[-1]) + threshold + 1 for threshold in (1, self.max_silent_days)
        ]
        if upcoming_days := [day for day in transition_days if day > today]:
            state.setTimeoutTimestamp(min(upcoming_days) * DAY_MILLIS)

        changes = _diff_episodes(
            self._episodes(stored_days, last_evaluated_day), self._episodes(days, today)
        )
        if rows := [(*key, *change) for change in changes]:
            yield pd.DataFrame(rows, columns=_CHANGE_COLUMNS, dtype=object)

    def _episodes(self, days: np.ndarray, today: int) -> Episodes:
        gap_lengths = np.diff(days, append=today)
        return_days = [*days[1:].tolist(), None]
        return {
            int(days[i]): (return_days[i], bool(gap_lengths[i] > self.max_silent_days))
            for i in np.flatnonzero(gap_lengths > 1)
        }


def _diff_episodes(before: Episodes, after: Episodes) -> Iterator[tuple]:
    for last_day in before.keys() - after.keys():
        yield last_day, None, True, False
    for last_day, (return_day, is_alert) in after.items() - before.items():
        was_alert = last_day in before and before[last_day][1]
        yield last_day, return_day, False, is_alert and not was_alert
