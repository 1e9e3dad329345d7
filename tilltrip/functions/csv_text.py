"""Column expressions for strict CSV parsing and validation.

Spark's CSV reader repairs stray quotes, trims numbers and pads short records. Ingestion must reject
each malformed line instead, so these expressions accept only well-formed text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Matches a comma and the following field. Possessive quantifiers prevent backtracking, so matching
# stays linear on long malformed lines.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^",]*+)'
_INTEGER_PATTERN = r"\A-?[0-9]++(?:\.0)?\z"


def strip_line(raw_line: Column) -> Column:
    """Strip a leading byte order mark and a trailing carriage return."""
    needs_strip = raw_line.startswith(_BYTE_ORDER_MARK) | raw_line.endswith("\r")
    stripped = F.regexp_replace(raw_line, rf"\A{_BYTE_ORDER_MARK}|\r\z", "")
    return F.when(needs_strip, stripped).otherwise(raw_line)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes.

    The quoting is valid if and only if joining the fields with commas reproduces the record.
    """
    matched_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN), 1
    )
    return F.when(record.contains('"'), matched_fields).otherwise(F.split(record, ","))


def unquote(field: Column) -> Column:
    """Remove the enclosing quotes from a well-formed field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_integer(text: Column, data_type: DataType | str) -> Column:
    """Parse digits with an optional minus and ``.0``; return null on invalid input or overflow."""
    return F.when(
        text.rlike(_INTEGER_PATTERN),
        F.substring_index(text, ".", 1).try_cast(data_type),
    )
