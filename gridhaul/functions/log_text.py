"""Column expressions for searching arrays of log lines. Single-line lookups use the first match.

Lines are matched with plain string comparisons, which are several times faster than running
regexes over the full text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, get, regexp_extract, substring_index

from gridhaul.functions.text import null_if_empty, token_at


def lines_containing(lines: Column | str, marker: str) -> Column:
    return F.filter(lines, lambda line: line.contains(marker))


def first_line_containing(lines: Column | str, marker: str) -> Column:
    return get(lines_containing(lines, marker), 0)


def line_after(lines: Column | str, marker: str) -> Column:
    # array_position is 1-based and get is 0-based, so this selects the next line.
    return get(lines, array_position(lines, first_line_containing(lines, marker)))


def extract_variable(lines: Column | str, name: str) -> Column:
    """Extract the value after the last ``=`` in the first line starting with ``name=``.

    Returns null if the value is missing or empty.
    """
    assignment = get(F.filter(lines, lambda line: line.startswith(f"{name}=")), 0)
    return null_if_empty(substring_index(assignment, "=", -1))


def field(line: Column, name: str) -> Column:
    """Extract the value after the first ``name=``, up to a space or tab; empty if absent."""
    return regexp_extract(line, rf"{name}=([^ \t]*)", 1)


def last_source(line: Column) -> Column:
    """Extract the source that served a transfer: the last of the attempted sources listed."""
    return token_at(regexp_extract(line, r"(?s)Source=(.*?)Destination=", 1), -1)
