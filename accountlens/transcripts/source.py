"""Ingest uploaded call files and verify the upload.

Both jobs read the ``call_files`` table by default. With ``from_text_files``, they treat ``source``
as a directory of raw text files instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.operators.ranking import top_n
from accountlens.sources.scratch import releases_scratch
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, open_tables
from accountlens.sources.text_files import read_text_files
from accountlens.transcripts.names import first_date_in_path, account_name_from_path

TRANSCRIPTS = "transcripts"


def with_call_details(files_df: DataFrame) -> DataFrame:
    """Add ``account_name`` and ``call_date`` columns parsed from each file's path."""
    return files_df.withColumns(
        {"account_name": account_name_from_path(), "call_date": first_date_in_path()}
    )


@releases_scratch
def transcript_source_build(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    from_text_files: bool = False
) -> DataFrame:
    """Write ``transcripts``: each call's full text, with the account and date parsed from its path."""
    transcripts_df = with_call_details(
        _read_call_files(spark, source, from_text_files)
    ).select(
        "file_path",
        "account_name",
        "call_date",
        F.col("content").alias("transcript_text"),
    )
    return TableStore(spark, target).replace(TRANSCRIPTS, transcripts_df)


def transcript_file_listing(
    spark: SparkSession,
    source: Source,
    *,
    from_text_files: bool = False,
    limit: int = 10
) -> DataFrame:
    """List the most recently modified files, with the total file count and size on each row."""
    files_df = _read_call_files(spark, source, from_text_files).select(
        "file_path", "modified_at", "size_bytes"
    )
    totals = {
        "total_files": files_df.agg(F.count("*")).scalar(),
        "total_bytes": files_df.agg(F.sum("size_bytes")).scalar(),
    }
    return top_n(files_df, limit, F.desc("modified_at"), "file_path").withColumns(
        totals
    )


def _read_call_files(
    spark: SparkSession, source: Source, from_text_files: bool
) -> DataFrame:
    if from_text_files:
        return read_text_files(spark, source)
    size_bytes = F.octet_length("content").cast("long")
    return open_tables(spark, source).call_files.withColumn("size_bytes", size_bytes)
