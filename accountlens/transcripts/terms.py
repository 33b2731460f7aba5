"""Tokenization and stemming for transcript search."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountlens.functions.columns import ColumnOrName

# Suffixes stripped during stemming. Words ending in "ss" are left intact.
SUFFIXES = ("ions", "ion", "ing", "ed", "es", "e", "s")

_LETTER = r"[\p{L}\p{N}]"
_SUFFIX_PATTERN = f"(?:(?:{'|'.join(SUFFIXES)})(?<!ss))"
_STEM_AND_SUFFIX_PATTERN = (
    f"({_LETTER}{{4,}}?|{_LETTER}+){_SUFFIX_PATTERN}?(?!{_LETTER})"
)


def words(text: ColumnOrName) -> Column:
    """Extract maximal runs of Unicode letters or digits, preserving case.

    Lowercase only after tokenizing: lowercasing can add combining marks, which would split a word.
    """
    return F.regexp_extract_all(text, F.lit(f"{_LETTER}+"), 0)


def tokenize(text: ColumnOrName) -> Column:
    """Split text into lowercase tokens, preserving order and duplicates."""
    return F.transform(words(text), F.lower)


def has_terms(text_col: str) -> Column:
    """Return whether the text column contains at least one word."""
    return F.col(text_col).rlike(_LETTER)


def extract_stems(text: ColumnOrName) -> Column:
    """Return the distinct lowercase stems in the text.

    A common English suffix is stripped only if at least four characters remain.
    """
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_STEM_AND_SUFFIX_PATTERN), 1)
    )


def stem_of(term: ColumnOrName) -> Column:
    """Return the stem of a single lowercase word."""
    return F.regexp_extract(term, _STEM_AND_SUFFIX_PATTERN, 1)
