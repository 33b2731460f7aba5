"""Fuzzy-match call files to accounts when file names are misspelt or have no date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.columns import is_true
from accountlens.operators.accounts import select_accounts
from accountlens.operators.edit_distance import edit_distance_join
from accountlens.operators.joins import shuffle_join
from accountlens.sources.scratch import materialize
from accountlens.sources.tables import Source, open_tables
from accountlens.transcripts.names import account_stem

MAX_EDIT_DISTANCE = 2


def file_label() -> Column:
    """Extract the lowercased file name from ``file_path``, up to its last underscore."""
    return F.lower(
        F.regexp_replace(F.substring_index("file_path", "/", -1), r"_[^_]*\z", "")
    )


def fuzzy_match_labels(
    files: DataFrame, accounts: DataFrame, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Match each (file_path, label) row to all accounts with a stem within ``max_distance`` edits.

    ``is_best`` flags a file's closest accounts. ``status`` is "matched" if there is exactly one and
    "ambiguous" if several tie; accounts that share a stem count separately. A file with no match,
    or with a null or empty label, gets a single "unmatched" row. Distances are computed once per
    distinct label, however many files share it. Stems, labels and matches are never collected to
    the driver.
    """
    stems = accounts.select(
        "account_id", "account_name", F.lower(account_stem()).alias("stem")
    )
    stem_counts = materialize(stems.where(F.col("stem") != "").groupBy("stem").count())
    labels = files.select("label").where(F.col("label") != "")
    candidates = materialize(
        edit_distance_join(labels, stem_counts.select("stem"), max_distance)
    )
    best_per_label = (
        shuffle_join(candidates, stem_counts, "stem")
        .groupBy("label", "distance")
        .agg(F.sum("count").alias("accounts"))
        .groupBy("label")
        .agg(F.min(F.struct("distance", "accounts")).alias("best"))
    )
    matches = materialize(
        shuffle_join(
            stems, shuffle_join(candidates, best_per_label, "label"), "stem", "inner"
        )
    )
    best_count = F.col("best.accounts")
    status = (
        F.when(best_count == 1, "matched")
        .when(best_count > 1, "ambiguous")
        .otherwise("unmatched")
    )
    return shuffle_join(files.select("file_path", "label"), matches, "label").select(
        "file_path",
        "account_id",
        "account_name",
        "distance",
        is_true(F.col("distance") == F.col("best.distance")).alias("is_best"),
        status.alias("status"),
    )


def match_call_accounts(
    spark: SparkSession, source: Source, *, max_distance: int = MAX_EDIT_DISTANCE
) -> DataFrame:
    """Return the candidate accounts for each call file, tolerating typos in the file name."""
    tables = open_tables(spark, source)
    files = tables.call_files.withColumn("label", file_label())
    return fuzzy_match_labels(files, select_accounts(tables), max_distance)
