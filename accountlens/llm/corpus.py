"""Corpus table readers, document keys and tokenization helpers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accountlens.sources.tables import Folder, resolve_table_path

# Matches a run of any characters except ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a run of ASCII letters, ASCII digits and non-ASCII characters. Separators are listed
# individually because Java uses a lookup table for single characters but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
ALNUM_TOKEN_PATTERN = f"[^{_SEPARATORS}]+"


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    """Read a corpus Parquet table by name.

    The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
    html), ``labels`` (doc_id, quality, toxic) and ``benchmark`` (item_id, text).
    """
    return spark.read.parquet(resolve_table_path(spark, folder, name))


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return F.coalesce(F.col(col_name), F.lit(""))


def document_key(hash_col: str | None = None) -> Column:
    """Build a key that identifies a document even if ``doc_id`` is null or not unique.

    The key combines the id with a hash of the text. Pass ``hash_col`` to reuse a precomputed hash.
    Keys sort by id, nulls last. Rows with the same id and text have the same key.
    """
    text_hash = F.col(hash_col) if hash_col else F.xxhash64("text")
    return F.struct(
        F.isnull("doc_id").alias("anonymous"), "doc_id", text_hash.alias("revision")
    )


def words(text: Column, pattern: str = WHITESPACE_TOKEN_PATTERN) -> Column:
    """Tokenize a text column into an array of words."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def lower_ascii(word: Column) -> Column:
    """Lowercase ASCII letters only. ``translate`` is slow, so it is used only as a fallback."""
    return (
        F.when(F.octet_length(word) == F.length(word), F.lower(word))
        .when(word.rlike("[A-Z]"), F.translate(word, ascii_uppercase, ascii_lowercase))
        .otherwise(word)
    )
