"""Strict parsing of CSV records and fields.

Spark's built-in conversions accept stray quotes, padding, ``nan`` and dates such as ``2024-3-1``.
These functions validate the format first and return null for malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from haulcast.functions.numbers import finite_or_null
from haulcast.schemas import DATE, DOUBLE, INT, LONG, STRING, TIMESTAMP_NTZ

# An RFC 4180 field. The quantifiers are possessive so that long fields need no backtracking stack.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER_PATTERN = "[+-]?[0-9]++"
_TYPE_PATTERNS = {
    INT: _INTEGER_PATTERN,
    LONG: _INTEGER_PATTERN,
    DOUBLE: r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    DATE: _DATE_PATTERN,
    TIMESTAMP_NTZ: _DATE_PATTERN + " [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def matches(text: Column, pattern: str) -> Column:
    """Check for a full-string match. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def matches_type_format(text: Column, data_type: DataType) -> Column:
    """Check that the text is formatted as a number, date or timestamp, without a range check."""
    return matches(text, _TYPE_PATTERNS[data_type])


def strict_cast(text: Column, data_type: DataType) -> Column:
    """Cast text to ``data_type``, returning null if it is malformed, invalid or out of range."""
    if data_type == STRING:
        return text
    value = text.try_cast(data_type)
    return F.when(
        matches_type_format(text, data_type),
        finite_or_null(value) if data_type == DOUBLE else value,
    )


def split_records(text: Column, num_fields: int) -> Column:
    """Split file contents into an array of records, without line terminators.

    A record spans a quoted line break only if that gives it ``num_fields`` well-formed fields.
    Otherwise it ends at the line break, so an unclosed quote cannot corrupt other records.
    """
    line_end_pattern = r"(?:\r\n?|\n|\z)"
    record_pattern = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}"
    return F.regexp_extract_all(
        text, F.lit(rf"({record_pattern}|[^\r\n]*+){line_end_pattern}")
    )


def split_raw_fields(line: Column, num_fields: int) -> Column:
    """Split a record into an array of fields, preserving their quotes.

    Return null if the quoting is malformed or there aren't exactly ``num_fields`` fields.
    """
    is_plain = ~(line.contains('"') | line.contains("\n") | line.contains("\r"))
    num_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    is_well_formed = matches(
        line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}"
    )
    return F.when(is_plain & (num_commas == num_fields - 1), F.split(line, ",")).when(
        is_well_formed,
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")),
    )


def field_text(raw: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    unquoted = F.replace(
        raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(raw.isin("", '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )
