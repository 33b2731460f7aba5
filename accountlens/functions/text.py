"""Identifier formatting, string formatting and deterministic hash bucketing."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountlens.functions.columns import ColumnOrName, as_column


def format_template(template: str, **fields: Column) -> Column:
    """Render a template such as ``"SUB-{serial_num}"``; return null if any field is null.

    Each field resolves to the keyword argument of that name, falling back to the column.
    """
    return F.concat(*_parse_template(template, fields))


def format_template_null_safe(template: str, **fields: Column) -> Column:
    """Render a template like :func:`format_template`, treating null fields as empty strings."""
    return F.concat_ws("", *_parse_template(template, fields))


def format_serial_code(prefix: str, number: ColumnOrName, digits: int) -> Column:
    """Append the zero-padded number to the prefix. Unlike ``lpad``, this never truncates."""
    text = as_column(number).cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(text, F.greatest(F.length(text), F.lit(digits)), "0")
    )


def format_dollars(amount: ColumnOrName) -> Column:
    """Format an amount as whole dollars with thousands separators, rounding half to even."""
    return F.concat(F.lit("$"), F.format_number(F.bround(amount, 0), 0))


def hash_bucket(text: ColumnOrName, num_buckets: int) -> Column:
    """Hash the text to a deterministic bucket from 0 to ``num_buckets - 1``.

    Uses the first 32 bits of the MD5 digest so that other systems can reproduce the result.
    """
    digest = F.md5(as_column(text).cast("string"))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % num_buckets).cast(
        "int"
    )


def _parse_template(template: str, fields: dict[str, Column]) -> list[Column]:
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field:
            parts.append(as_column(fields.get(field, field)).cast("string"))
    return parts
