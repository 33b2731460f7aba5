"""Predicates and standard measures for the ``opportunities`` table.

A deal's flags and stage can be inconsistent, so each definition states which one it uses.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountlens.functions.numbers import sum_if

NEW_BUSINESS = "New Business"
EXPANSION = "Expansion"
RENEWAL = "Renewal"
WON_STAGE = "Closed Won"
LOST_STAGE = "Closed Lost"


def is_won() -> Column:
    """Check whether the deal is flagged as won."""
    return F.col("is_won")


def is_closed() -> Column:
    """Check whether the deal is flagged as closed."""
    return F.col("is_closed")


def is_open() -> Column:
    """Check whether the deal is flagged as not closed."""
    return ~is_closed()


def is_closed_not_won() -> Column:
    """Check whether the deal is flagged as closed but not won."""
    return is_closed() & ~is_won()


def is_of_type(deal_type: str) -> Column:
    """Check whether the deal has the given type."""
    return F.col("deal_type") == deal_type


def lost_deals() -> Column:
    """Count the deals in the lost stage."""
    return F.count_if(F.col("stage") == LOST_STAGE).alias("lost_deals")


def lost_amount() -> Column:
    """Sum the amount of deals flagged as closed but not won."""
    return sum_if(is_closed_not_won(), "amount").alias("lost_amount")


def open_amount() -> Column:
    """Sum the amount of deals flagged as not closed."""
    return sum_if(is_open(), "amount").alias("open_amount")


def won_arr() -> Column:
    """Sum the annual recurring revenue of deals flagged as won."""
    return sum_if(is_won(), "arr").alias("won_arr")
