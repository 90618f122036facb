"""Strict parsers for numbers, dates, CSV lines and JSON in untrusted text.

Spark's casts are too permissive for source data: they accept non-ASCII digits, tabs and `2025-1`. These
functions validate the format first. Invalid input returns null, whether ANSI mode is on or off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
RATE_TYPE = "decimal(18,8)"

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]{1,6} *+\z"
_MANTISSA_PATTERN = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_ZERO_MANTISSA_PATTERN = r"(?:0++(?:\.0*+)?|\.0++)"
_DECIMAL_PATTERN = rf"\A *+[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})? *+\z"
# `0e50` and `1e-999999999` both round to zero, but the cast rejects one and crashes on the other.
_ZERO_OR_UNDERFLOW_PATTERN = rf"\A *+[+-]?(?:{_ZERO_MANTISSA_PATTERN}[eE][+-]?[0-9]++|{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{5,}}) *+\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_CSV_FIELD_PATTERN = r',("(?:[^"]++|"")*+[^,]*+|[^,]*+)'


def whole_number(text: Column) -> Column:
    """Parse an optionally signed integer of up to six digits, ignoring leading and trailing spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def money(text: Column) -> Column:
    """Parse a decimal amount with an optional exponent, rounding half away from zero to the cent."""
    return _parse_decimal(text, MONEY_TYPE)


def rate(text: Column) -> Column:
    """Parse an exchange rate with the same rules as `money`, but to eight decimal places."""
    return _parse_decimal(text, RATE_TYPE)


def _parse_decimal(text: Column, decimal_type: str) -> Column:
    return F.coalesce(
        F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast(decimal_type)),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), F.lit(0).cast(decimal_type)),
    )


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def empty_as_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving their quotes (see `unquote`).

    Unlike `from_csv`, this needs no fixed column count and distinguishes empty fields from missing ones.
    """
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a CSV field and unescape doubled quotes."""
    unquoted = F.regexp_replace(F.substr(field, F.lit(2)), '"("?)', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_json_document(text: Column) -> Column:
    """Parse text as a variant if it is exactly one JSON value, otherwise return null. Preserves decimal precision."""
    # The parser stops after the first value, so wrap the text in an array to detect trailing content.
    values = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast(
        "array<variant>"
    )
    return F.when(F.array_size(values) == 1, F.get(values, 0))


def extract_json_rate(rates_json: Column, currency: Column) -> Column:
    """Extract a currency's rate from a JSON object of rates, accepting quoted and unquoted numbers."""
    return rate(
        F.try_element_at(
            parse_json_document(rates_json).try_cast("map<string,string>"), currency
        )
    )
