"""Link call files to accounts.

File names contain a normalized form of the account name, called the stem. The normalization is not
reversible, so account names are normalized the same way and the stem is used as the join key. A
file matches every account that shares its stem.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.operators.accounts import select_accounts
from accountlens.operators.joins import lookup_join
from accountlens.operators.ranking import number_rows_per_group
from accountlens.sources.tables import Source, open_tables
from accountlens.transcripts.names import account_stem, date_from_suffix, file_stem


def with_call_summary(
    accounts: DataFrame, files: DataFrame, *aggregations: Column
) -> DataFrame:
    """Add per-account call aggregates to a DataFrame with an ``account_name`` column.

    Aggregations may reference ``call_date`` and any column of ``files``. Their results are null for
    accounts with no calls.
    """
    summary = dated_calls(files).groupBy("stem").agg(*aggregations)
    return lookup_join(
        accounts.withColumn("stem", account_stem()), summary, "stem"
    ).drop("stem")


def latest_call_file() -> Column:
    """Aggregate to the path of the latest call, as ranked by :func:`account_call_history`."""
    return F.min_by("file_path", newest_first_sort_key())


def newest_first_sort_key() -> Column:
    """Return a sort key that matches the call order of :func:`account_call_history`."""
    return F.struct(F.isnull("call_date"), -F.unix_date("call_date"), "file_path")


def account_call_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each account's recorded calls, ranked newest first, with the total call count.

    Calls with an invalid date in the file name rank last.
    """
    tables = open_tables(spark, source)
    calls = dated_calls(tables.call_files).select("stem", "file_path", "call_date")
    ranked = number_rows_per_group(
        calls, "stem", F.desc("call_date"), "file_path", name="recency_rank"
    )
    call_counts = ranked.groupBy("stem").agg(F.count("*").alias("calls_on_file"))
    accounts = select_accounts(tables).withColumn("stem", account_stem())
    return lookup_join(
        ranked, lookup_join(accounts, call_counts, "stem", "inner"), "stem", "inner"
    ).select(
        "account_id",
        "file_path",
        "account_name",
        "call_date",
        F.col("recency_rank").cast("int"),
        "calls_on_file",
    )


def dated_calls(files: DataFrame) -> DataFrame:
    """Parse ``stem`` and ``call_date`` from file names, dropping files without a date suffix."""
    calls = files.withColumns({"stem": file_stem(), "call_date": date_from_suffix()})
    return calls.where(F.col("stem").isNotNull())
