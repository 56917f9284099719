"""Hostname parsing. Labels are the dot-separated components of a hostname."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    length,
    lit,
    regexp_replace,
    split,
    substr,
    substring_index,
    transform,
)

from gridhaul.functions.text import format_or_na, unsigned


def first_label(name: Column | str) -> Column:
    return substring_index(name, ".", 1)


def last_label(name: Column | str) -> Column:
    return substring_index(name, ".", -1)


def strip_port(name: Column | str) -> Column:
    return substring_index(name, ":", 1)


def domain(name: Column | str) -> Column:
    """Return everything after the first label, with its leading dot; empty if unqualified."""
    return substr(name, length(first_label(name)) + 1)


def prefix(name: Column | str) -> Column:
    """Return the prefix shared by a cluster's hosts: the first label with digits removed."""
    return regexp_replace(first_label(name), "[0-9]+", "")


def radical(name: Column | str) -> Column:
    """Parse the host's number within its cluster from the first label, or return null."""
    return unsigned(regexp_replace(first_label(name), "[A-Za-z-]+", ""))


def model_name(name: Column | str) -> Column:
    """Normalize a hostname to its cluster member name: ``r2wn-007.a.xa`` to ``rwn-2007.a.xa``."""
    return concat(prefix(name), format_or_na(radical(name)), domain(name))


def shortened_forms(name: Column | str) -> Column:
    """Return all dot-delimited prefixes, including the full name: ``a``, ``a.b``, ``a.b.c``."""
    return transform(
        split(name, r"\."), lambda _, index: _first_labels(name, index + 1)
    )


def _first_labels(name: Column | str, count: Column) -> Column:
    return call_function("substring_index", name, lit("."), count)
