"""Create a DataFrame from a small set of Python records, such as job parameters."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from ``records`` with the given DDL schema; missing fields are null.

    Unlike ``createDataFrame``, this starts no Python worker, and the optimizer knows that the
    result is small.
    """
    records_json = F.lit(json.dumps(list(records), default=str))
    parsed = F.from_json(
        records_json, ArrayType(StructType.fromDDL(schema)), {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
