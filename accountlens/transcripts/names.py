"""Parse call file names, which have the format ``<Account_Name>_<YYYY-MM-DD>.txt``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_SUFFIX_PATTERN = rf"_({_DATE_PATTERN})\.txt\z"


def account_name_from_path() -> Column:
    """Extract the account name from ``file_path``. Not a safe join key, as punctuation is lost."""
    return F.translate(F.trim(_file_name_without_suffix()), "_", " ")


def first_date_in_path() -> Column:
    """Parse the first date-like substring of ``file_path``; null if missing or invalid."""
    return _try_parse_date(F.regexp_extract("file_path", _DATE_PATTERN, 0))


def date_from_suffix() -> Column:
    """Parse the date suffix of the file name; null if missing or invalid."""
    return _try_parse_date(F.regexp_extract("file_path", _DATE_SUFFIX_PATTERN, 1))


def file_stem() -> Column:
    """Return the file name without its date suffix; null if it has no such suffix."""
    return F.when(
        F.col("file_path").rlike(_DATE_SUFFIX_PATTERN), _file_name_without_suffix()
    )


def account_stem() -> Column:
    """Normalize ``account_name`` as the call recorder does, for joining on :func:`file_stem`."""
    return F.translate(F.replace("account_name", F.lit("&"), F.lit("and")), " '.", "_")


def _file_name_without_suffix() -> Column:
    return F.regexp_replace(
        F.substring_index("file_path", "/", -1), _DATE_SUFFIX_PATTERN, ""
    )


def _try_parse_date(text: Column) -> Column:
    return F.when(~text.startswith("0000"), text.try_cast("date"))
