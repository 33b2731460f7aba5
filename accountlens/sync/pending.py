"""Select the cases that still need to be synced to an external system."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SyncMode = Literal["resume", "full"]

# Prefixes of the case numbers issued by each external system.
CRM_PREFIX, TRACKER_PREFIX = "0", "TKT-"


def select_cases_to_sync(
    support_cases: DataFrame, case_num_prefix: str, mode: SyncMode
) -> DataFrame:
    """Return all cases in ``full`` mode, or those numbered by another system in ``resume`` mode."""
    if mode == "full":
        return support_cases
    if mode == "resume":
        return support_cases.where(~F.col("case_num").startswith(case_num_prefix))
    raise ValueError(f"mode must be 'resume' or 'full', not {mode!r}")
