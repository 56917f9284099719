"""Strict string parsers. Malformed input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    get,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    try_element_at,
)

MISSING = "NA"


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def extract_or_null(text: Column | str, pattern: str) -> Column:
    """Return the first capture group if the pattern matches the entire string, otherwise null.

    Returning an empty string would make a downstream cast throw and catch an exception per row.
    """
    return get(regexp_extract_all(text, lit(rf"\A{pattern}\z")), 0)


def integer(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional minus sign, returning null on overflow.

    This is stricter than a plain cast, which would also accept " +1".
    """
    return extract_or_null(text, "(-?[0-9]+)").try_cast(data_type)


def unsigned(text: Column | str, data_type: str = "bigint") -> Column:
    """Parse unsigned ASCII digits, returning null on overflow."""
    return extract_or_null(text, "([0-9]+)").try_cast(data_type)


def token_at(text: Column | str, position: int) -> Column:
    """Return the space- or tab-delimited token at a 1-based position (from the end if negative)."""
    tokens = array_remove(split(replace(text, lit("\t"), lit(" ")), " "), "")
    return try_element_at(tokens, lit(position))


def split_non_empty(text: Column | str, separator: str) -> Column:
    """Split a string into its non-empty tokens, in order. Null input yields an empty array."""
    return array_remove(split(coalesce(text, lit("")), rf"\Q{separator}\E"), "")


def format_or_na(value: Column) -> Column:
    """Format a value for model files, rendering null as ``NA``."""
    return coalesce(value.cast("string"), lit(MISSING))
