"""Helpers for building small corpora. All texts, addresses and pages in these tests are synthetic."""

import random
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

# Column names that the operators use internally or in their output.
COLLIDING_COLUMN_NAMES = (
    """doc row count words kept digest label features rate copies cut edges stays term
    n_words n_tokens payload content host _hash _block a.b""".split()
)

LOWER_ASCII = str.maketrans(ascii_uppercase, ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "É ß İ 😀\x00\x1f",
    "a\r\nb\n\nc",
]


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each colliding name."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = [F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES]
    return spark.createDataFrame(table).repartition(3).select("*", *extra_columns)


def random_text(seed: object, n_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate random text in which every fifth word is "the". Different seeds share no phrases."""
    rng = random.Random(str(seed))
    return " ".join(
        (
            "the"
            if position % 5 == 2
            else "".join(rng.choices(alphabet, k=rng.randint(3, 8)))
        )
        for position in range(n_words)
    )


def edited(text: str, n_edits: int, seed: object) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(map(tuple, df.select(*columns).collect()))
