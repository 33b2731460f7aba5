"""Export tickets to the tracker and write back case numbers issued by external systems."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.builds.support import CASE_FLAT, case_flat
from accountlens.config import DEFAULT_AS_OF
from accountlens.functions import cases
from accountlens.functions.text import format_template_null_safe
from accountlens.operators.accounts import with_known_account
from accountlens.operators.merging import apply_updates, latest_per_key
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Source, open_tables
from accountlens.sync.pending import TRACKER_PREFIX, SyncMode, select_cases_to_sync

TRACKER_OUTBOX = "tracker_outbox"
ISSUED_NUMBERS = "issued_case_numbers"
UNMATCHED_RECEIPTS = "unmatched_receipts"

# Tracker summary length limit and ticket templates.
MAX_SUMMARY_LENGTH = 255
SUMMARY_TEMPLATE = "{account_name} - {title}"
DESCRIPTION_TEMPLATE = (
    "Customer: {account_name}\n"
    "Product: {product_name}\n"
    "Area: {area} > {sub_area}\n"
    "Priority: {priority}\n"
    "Status: {status}\n"
    "\n"
    "Issue: {title}"
)


def ticket_tracker_sync(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    mode: SyncMode = "resume",
) -> DataFrame:
    """Write a JSON ticket to ``tracker_outbox`` for each case that has no tracker number yet.

    Active tickets go to the ``batch=open`` partition, and those to be closed immediately to
    ``batch=closed``. ``mode="full"`` includes all cases. The outbox is overwritten, so reruns
    create no duplicates. Returns the tickets as read back from the JSON files.
    """
    tables = open_tables(spark, source)
    pending_cases = select_cases_to_sync(tables.support_cases, TRACKER_PREFIX, mode)
    tickets = with_known_account(pending_cases, tables, "account_name").select(
        "case_id",
        F.when(cases.is_active(), "open").otherwise("closed").alias("batch"),
        F.substring(
            format_template_null_safe(SUMMARY_TEMPLATE), 1, MAX_SUMMARY_LENGTH
        ).alias("summary"),
        format_template_null_safe(DESCRIPTION_TEMPLATE).alias("description"),
    )
    outbox_path = TableStore(spark, target).path(TRACKER_OUTBOX)
    writer = tickets.write.option("partitionOverwriteMode", "static").partitionBy(
        "batch"
    )
    writer.json(outbox_path, mode="overwrite")
    return (
        spark.read.schema(tickets.schema)
        .json(outbox_path, mode="FAILFAST")
        .select(*tickets.columns)
    )


def write_back_case_numbers(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    *,
    receipts: DataFrame,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Merge case numbers issued by an external system into the stored cases in a single pass.

    ``receipts`` has ``case_id`` and the issued ``case_num``, which is null for a failed request.
    The numbers are upserted into ``issued_case_numbers``, and that whole table is applied to the
    current source cases to produce the target's ``support_cases`` and ``case_flat``. Numbers with
    no matching source case are written to ``unmatched_receipts`` and applied once the case appears.

    Returns all cases, with ``renumbered`` set where the number now differs from the source.
    """
    tables = open_tables(spark, source)
    store = TableStore(spark, target)
    new_numbers = latest_per_key(
        receipts.dropna(subset=["case_id", "case_num"]), ["case_id"], ["case_num"]
    )
    issued_numbers = store.update(
        ISSUED_NUMBERS,
        lambda existing: existing.join(new_numbers, "case_id", "anti").unionByName(
            new_numbers
        ),
        initial=new_numbers.limit(0),
    )
    merged_cases = store.replace(
        "support_cases", apply_updates(tables.support_cases, issued_numbers, "case_id")
    )
    store.replace(
        UNMATCHED_RECEIPTS, issued_numbers.join(merged_cases, "case_id", "anti")
    )
    store.replace(
        CASE_FLAT, case_flat(tables.replacing(support_cases=merged_cases), as_of)
    )

    source_numbers = tables.support_cases.select(
        "case_id", F.col("case_num").alias("source_num")
    )
    is_renumbered = ~F.col("case_num").eqNullSafe(F.col("source_num"))
    return merged_cases.join(source_numbers, "case_id", "left").select(
        "case_id", "case_num", "account_id", "status", is_renumbered.alias("renumbered")
    )
