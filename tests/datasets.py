"""Build source datasets for tests."""

import shutil
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from accountlens.sources.literals import create_literal_df
from accountlens.sources.schemas import SCHEMAS, TABLE_NAMES

NON_NULLABLE_COLUMNS = {
    "accounts": ["account_id"],
    "sales_users": ["user_id"],
    "products": ["sku"],
    "opportunities": ["opportunity_id"],
    "opportunity_lines": ["line_id"],
    "support_cases": ["case_id"],
    "install_base": [],
    "tenant_subscriptions": ["tenant_id"],
    "telemetry_daily": ["tenant_id", "observation_date", "loaded_at"],
    "usage_monthly": ["tenant_id", "month_start", "feature"],
    "bot_traffic": ["tenant_id", "event_date", "loaded_at"],
    "call_files": ["file_path", "modified_at", "content"],
}
TABLES_ALLOWING_DUPLICATES = {
    "install_base",
    "tenant_subscriptions",
    "telemetry_daily",
    "usage_monthly",
    "bot_traffic",
}

# Edge cases most likely to expose bugs: lookback window boundaries, a timestamp in a daylight
# saving time gap, rounding ties, negative numbers, and synthetic strings.
EDGE_DAYS = [
    date(2025, 7, 1),
    date(2026, 1, 1),
    date(2026, 1, 2),
    date(2026, 4, 2),
    date(2026, 5, 2),
    date(2026, 6, 1),
    date(2026, 6, 29),
    date(2026, 7, 1),
    date(2026, 9, 29),
]
EDGE_MIDNIGHTS = [datetime(day.year, day.month, day.day) for day in EDGE_DAYS]
EDGE_CASE_VALUES = {
    pa.date32(): EDGE_DAYS + [day - timedelta(days=1) for day in EDGE_DAYS],
    pa.timestamp("us"): [
        *EDGE_MIDNIGHTS,
        *(midnight - timedelta(microseconds=1) for midnight in EDGE_MIDNIGHTS),
        datetime(2026, 3, 8, 2, 30),
    ],
    pa.decimal128(18, 2): [
        Decimal(text) for text in ("0", "2.5", "-1235.5", "30", "0.8")
    ],
    pa.int64(): [0, 7, 25],
    pa.string(): ["", " ", "null", 'Zoë & "Co." \\ 🙂\n'],
}


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame from tuples."""
    column_names = StructType.fromDDL(schema).names
    return create_literal_df(
        spark, (dict(zip(column_names, row)) for row in rows), schema
    )


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named source table's schema; missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def write_tables(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> Path:
    """Write all source tables, leaving those not in ``rows_by_table`` empty."""
    for name in TABLE_NAMES:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return output_dir


def deliver(source_dir: Path, name: str, table: pa.Table) -> None:
    """Append a new Parquet file to a table's directory."""
    (source_dir / name).mkdir(parents=True, exist_ok=True)
    file_index = len(list((source_dir / name).iterdir()))
    pq.write_table(table, source_dir / name / f"delivery-{file_index}.parquet")


def copy_tables(source_dir: Path, output_dir: Path, *names: str) -> None:
    """Copy the named tables to another source directory."""
    output_dir.mkdir(exist_ok=True)
    for name in names:
        shutil.copyfile(source_dir / f"{name}.parquet", output_dir / f"{name}.parquet")


def write_dirty_copy(source_dir: Path, output_dir: Path) -> Path:
    """Copy the tables, injecting nulls, edge-case values, duplicates and skew on one account."""
    rng = np.random.default_rng(7)
    hot_account = pq.read_table(source_dir / "accounts.parquet")["account_id"][1]
    for name in TABLE_NAMES:
        table = pq.read_table(source_dir / f"{name}.parquet")
        n_rows = len(table)
        protected_columns = (
            ["month_start"]
            if name in TABLES_ALLOWING_DUPLICATES
            else table.column_names[:1]
        )
        columns = {}
        for column, values in zip(table.column_names, table.columns):
            if column == "account_id" and name != "accounts":
                values = pc.if_else(rng.random(n_rows) < 1 / 3, hot_account, values)
            if column not in protected_columns and values.type in EDGE_CASE_VALUES:
                choices = pa.array(EDGE_CASE_VALUES[values.type], values.type)
                edge_values = choices.take(rng.integers(len(choices), size=n_rows))
                values = pc.if_else(rng.random(n_rows) < 0.04, edge_values, values)
            if column not in NON_NULLABLE_COLUMNS[name]:
                values = pc.if_else(rng.random(n_rows) < 0.04, None, values)
            columns[column] = values
        table = pa.table(columns)
        if name in TABLES_ALLOWING_DUPLICATES:
            table = pa.concat_tables([table, table.filter(rng.random(n_rows) < 0.1)])
        if name == "telemetry_daily":
            stops_reporting = pc.ends_with(pc.field("tenant_id"), "7")
            table = table.filter(
                ~stops_reporting | (pc.field("observation_date") < date(2026, 6, 24))
            )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir
