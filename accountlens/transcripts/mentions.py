"""Extract product mentions from call transcripts."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions.columns import explode_matching_labels
from accountlens.operators.joins import lookup_join
from accountlens.sources.tables import Tables
from accountlens.transcripts.calls import dated_calls, newest_first_sort_key
from accountlens.transcripts.captions import parse_caption_lines
from accountlens.transcripts.names import account_stem
from accountlens.transcripts.terms import words
from accountlens.transcripts.themes import THEME_TERMS

# Maps each flag column to the theme indicating that a call discusses a project or a pain point.
EVIDENCE_THEMES = {"project_calls": "tech_change", "pain_calls": "negative"}

_WORD_START = r"(?<![\p{L}\p{N}])"
_WORD_END = r"(?![\p{L}\p{N}])"


def product_mentions(tables: Tables) -> DataFrame:
    """Return one row per ``sku`` and transcript line mentioning it, for the accounts in ``tables``.

    Product names match case-insensitively on word boundaries, unless they are part of a longer
    product name. Each row includes the call's ``stem`` and one flag per evidence theme.
    """
    stems = tables.accounts.select(account_stem().alias("stem"))
    calls = lookup_join(dated_calls(tables.call_files), stems, "stem", "semi")
    calls = calls.withColumn(
        "terms", F.transform(words("content"), F.lower)
    ).withColumns(
        {
            flag: F.arrays_overlap("terms", F.lit(list(THEME_TERMS[theme])))
            for flag, theme in EVIDENCE_THEMES.items()
        }
    )
    lines = parse_caption_lines(calls, "stem", "call_date", *EVIDENCE_THEMES)
    return (
        lines.withColumn("lowered", F.lower("text"))
        .withColumn("sku", _explode_mentioned_skus(tables.products, F.col("lowered")))
        .withColumnRenamed("text", "passage")
    )


def mention_summaries(tables: Tables) -> DataFrame:
    """Return mention and call counts per account and SKU, with the latest call's first mention."""
    per_call = (
        product_mentions(tables)
        .groupBy("stem", "sku", "file_path", "call_date", *EVIDENCE_THEMES)
        .agg(
            F.count("*").alias("mentions"),
            F.min(F.struct("line_no", "speaker", "passage")).alias("line"),
        )
    )
    per_stem = per_call.groupBy("stem", "sku").agg(
        F.sum("mentions").alias("mentions"),
        F.count("*").alias("calls"),
        *(F.count_if(flag).alias(flag) for flag in EVIDENCE_THEMES),
        F.min_by(
            F.struct("file_path", "call_date", "line.*"), newest_first_sort_key()
        ).alias("latest"),
    )
    accounts = tables.accounts.select("account_id", account_stem().alias("stem"))
    return lookup_join(per_stem, accounts, "stem", "inner").select(
        "account_id", "sku", "mentions", "calls", *EVIDENCE_THEMES, "latest.*"
    )


def _explode_mentioned_skus(products: DataFrame, line: Column) -> Column:
    """Explode the SKUs mentioned in a lowercased line. The catalogue is small enough to collect."""
    named_products = products.where(F.col("product_name") != "")
    names_by_sku = dict(named_products.select("sku", F.lower("product_name")).collect())
    conditions = {
        sku: line.contains(name)
        & line.rlike(_product_name_pattern(name, set(names_by_sku.values())))
        for sku, name in names_by_sku.items()
    }
    return explode_matching_labels(conditions or {"": F.lit(False)})


def _product_name_pattern(name: str, all_names: Collection[str]) -> str:
    """Build a regex that matches ``name`` unless it is part of a longer product name."""
    negative_lookaheads = [
        f"(?!(?<={_WORD_START}{_escape_regex(other_name[:i])}){_escape_regex(other_name[i:])}{_WORD_END})"
        for other_name in all_names
        for i in range(len(other_name))
        if other_name != name and other_name.startswith(name, i)
    ]
    return "".join([_WORD_START, *negative_lookaheads, _escape_regex(name), _WORD_END])


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)
