"""Spark jobs: functions that take a SparkSession and a data directory and return a DataFrame.

Jobs that write results also take `out_dir`, the root of a `ResultStore`.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridhaul.plans import (
    dataflow,
    extraction,
    grid,
    learning,
    models,
    network,
    processing,
    replays,
    report,
    updates,
)

MODULES = (
    processing,
    extraction,
    updates,
    network,
    models,
    report,
    grid,
    dataflow,
    learning,
    replays,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
