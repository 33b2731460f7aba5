"""Count item co-occurrences across holders without enumerating each holder's item pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import number_rows
from accountlens.sources.scratch import materialize

_WORD_BITS = 64


def shared_holders(holdings: DataFrame, holder_col: str, item_col: str) -> DataFrame:
    """Return one row per ordered pair of distinct items that have a holder in common.

    ``holdings`` must have one row per holder and item, without nulls, and is read several times. The
    result has ``item``, ``other_item``, ``shared_holders``, ``item_holders`` and ``other_holders``.

    Each holder's items are packed into 64-bit masks. Summing each bit over an item's holders gives
    its co-occurrence counts with 64 items at once, so pairs are only generated after aggregation.
    """
    holdings = holdings.select(holder_col, F.col(item_col).alias("item"))
    items = _assign_item_bits(holdings)
    masks = (
        lookup_join(holdings, items, "item", "inner")
        .groupBy(holder_col, "word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask"))
    )
    bit_sums = ", ".join(f"sum(getbit(mask, {bit}))" for bit in range(_WORD_BITS))
    counts = (
        lookup_join(holdings, masks, holder_col, "inner")
        .groupBy("item", "word")
        .agg(F.expr(f"array({bit_sums})").alias("sums"))
        .select(
            "item", "word", F.posexplode_outer("sums").alias("bit", "shared_holders")
        )
        .where(F.col("shared_holders") > 0)
    )
    other_items = items.withColumnsRenamed(
        {"item": "other_item", "item_holders": "other_holders"}
    )
    return (
        counts.join(other_items, ["word", "bit"])
        .where(F.col("item") != F.col("other_item"))
        .join(items.select("item", "item_holders"), "item")
        .select("item", "other_item", "shared_holders", "item_holders", "other_holders")
    )


def _assign_item_bits(holdings: DataFrame) -> DataFrame:
    """Return each item with its holder count and its bitmask position (``word``, ``bit``)."""
    items = holdings.groupBy("item").agg(F.count("*").alias("item_holders"))
    index = F.col("number") - 1
    return materialize(
        number_rows(items, "item", name="number").select(
            "item",
            "item_holders",
            F.floor(index / _WORD_BITS).alias("word"),
            (index % _WORD_BITS).cast("int").alias("bit"),
        )
    )
