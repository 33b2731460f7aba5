"""Streaming jobs for bot traffic ingestion and daily block rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.functions.timing import start_of_month
from accountlens.operators.joins import join_null_safe
from accountlens.operators.merging import sum_by_key
from accountlens.operators.telemetry import tenant_day_traffic, with_block_rate
from accountlens.sources.schemas import SCHEMAS
from accountlens.sources.store import TableStore, Target
from accountlens.sources.tables import Folder
from accountlens.streaming.revised_table import MergeOnReadTable
from accountlens.streaming.runner import (
    AVAILABLE_NOW,
    StreamTrigger,
    read_table_stream,
    run_stream,
)

DISTINCT_BOT_TRAFFIC = "distinct_bot_traffic"


def _aggregate_block_rates(rates: DataFrame) -> DataFrame:
    totals_df = rates.drop("block_rate_pct", "is_anomaly", "batch")
    return with_block_rate(sum_by_key(totals_df, ["tenant_id", "event_date"]))


DAILY_BLOCK_RATES = MergeOnReadTable(
    "daily_block_rates",
    """tenant_id string, event_date date, blocked bigint, allowed bigint, challenged bigint,
       monitored bigint, total bigint, block_rate_pct double, is_anomaly boolean""",
    _aggregate_block_rates,
    dated_by="event_date",
)


def stream_bot_traffic_ingest(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate incoming bot traffic and append the new rows to ``distinct_bot_traffic``.

    Duplicates share the same event date and load time, so each batch is compared only with the
    stored rows that could match. Each batch writes its own partitions, which a retry overwrites.
    """
    store = TableStore(spark, target)
    traffic_df = read_table_stream(spark, source, "bot_traffic", pace)
    stored_schema = f"{SCHEMAS['bot_traffic']}, month date, batch bigint"

    def append_new_rows(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = store.read(DISTINCT_BOT_TRAFFIC, stored_schema)
        candidates_df = stored_df.where(
            _is_duplicate_candidate(batch_df) & (F.col("batch") != batch_id)
        )
        new_rows_df = join_null_safe(
            batch_df.distinct(), candidates_df, traffic_df.columns, "anti"
        )
        partition_columns = {
            "month": start_of_month("event_date"),
            "batch": F.lit(batch_id),
        }
        output_df = new_rows_df.withColumns(partition_columns)
        store.replace_partitions(
            DISTINCT_BOT_TRAFFIC, output_df, list(partition_columns)
        )

    run_stream(traffic_df, append_new_rows, store, DISTINCT_BOT_TRAFFIC, pace)
    return store.read(DISTINCT_BOT_TRAFFIC, traffic_df.schema)


def stream_daily_block_rate(
    spark: SparkSession,
    source: Folder,
    target: Target = None,
    *,
    pace: StreamTrigger = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each tenant's daily traffic by action and its block rate in ``daily_block_rates``.

    Late rows count toward their event date. A day is flagged as an anomaly if more than half of
    its traffic was blocked.
    """
    store = TableStore(spark, target)
    traffic_df = read_table_stream(spark, source, "bot_traffic", pace)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        DAILY_BLOCK_RATES.append(
            store, with_block_rate(tenant_day_traffic(batch_df)), batch_id
        )

    run_stream(traffic_df, process_batch, store, DAILY_BLOCK_RATES.name, pace)
    return DAILY_BLOCK_RATES.read(store)


def _is_duplicate_candidate(batch_df: DataFrame) -> Column:
    """Match stored rows in the batch's event months loaded at or after its earliest load time."""
    months, min_loaded_at = batch_df.agg(
        F.collect_set(start_of_month("event_date")), F.min("loaded_at").cast("string")
    ).first()
    in_load_range = F.col("loaded_at") >= F.lit(min_loaded_at).cast("timestamp_ntz")
    return F.col("month").isin(months) & in_load_range
