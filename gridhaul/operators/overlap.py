"""Count the intervals that use a resource concurrently, without a self-join.

The algorithm is a sort and a search (see `sweep`), so its cost grows with the number of intervals
rather than the number of overlaps. This module handles partitioning and skew:

* Rows are grouped by the keys and by the columns that all scopes have in common.
* A light group is shuffled once, unless it is already colocated, and one pass covers all scopes.
* A heavy group is split into periods several times as long as its longest interval. Each period
  also gets the few neighbouring intervals that can overlap its own, and becomes a separate group.
* A period that is still heavy is split by scope and resource, which yields mostly light groups.
* A resource that is still heavy is split into time tiles. A tile receives only the intervals that
  have an endpoint or a slice bound in it; all others are summarised by two running totals.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    try_divide,
    try_subtract,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gridhaul.functions.clock import int_div
from gridhaul.operators import sweep
from gridhaul.operators.groups import (
    apply_by_group_size,
    explode_range,
    lookup,
    get_max_group_rows,
    with_running_totals,
    sort_groups_within_partitions,
)
from gridhaul.workspace import stage

cloudpickle.register_pickle_by_value(sweep)

# Period length as a multiple of the longest interval, so that few intervals lie near a boundary.
PERIOD_LENGTHS = 8
# The densest time bucket of this length determines a resource's tile width.
DENSITY_SPAN = 64
TILE_KEY = ["tile", "resource"]

Scopes = Mapping[str, Sequence[str]]


def measure_overlap(
    intervals: DataFrame,
    keys: Sequence[str],
    scopes: Scopes,
    row_id: Sequence[str],
    sizing: DataFrame | None = None,
    is_colocated: bool = False,
) -> DataFrame:
    """Add ``overlaps_<scope>`` and ``concurrency_<scope>`` to intervals uniquely keyed by `row_id`.

    ``begin``, ``end`` and ``slices`` must be integers. An interval with one slice may end before
    it begins; with more, each slice must have a length of at least 1. An interval's peers in a
    scope, including itself, match it on `keys` and on the scope's columns. If any scope column is
    null, both metrics are null.

    The overlap count is the number of peers that begin before it ends and end at or after its
    begin. The concurrency is the harmonic mean of that count over ``slices`` equal parts of the
    interval, and at least 1.

    Set `is_colocated` if the groups of `keys` are light and already colocated, as by
    `groups.union_and_colocate`.
    """
    scope_columns = dict.fromkeys(
        name for columns in scopes.values() for name in columns
    )
    group_keys = [
        *keys,
        *(
            name
            for name in scope_columns
            if all(name in columns for columns in scopes.values())
        ),
    ]
    if is_colocated:
        measured = _measure_within_partitions(intervals, group_keys, scopes)
    else:
        measured = apply_by_group_size(
            intervals,
            group_keys,
            light=partial(_repartition_and_measure, keys=group_keys, scopes=scopes),
            heavy=partial(
                _measure_by_period, keys=group_keys, scopes=scopes, row_id=row_id
            ),
            sizing=sizing,
            costly=True,
        )
    return measured.withColumns(
        {
            name: expr(f"IF({_has_resource(columns)}, {name}, NULL)")
            for scope, columns in scopes.items()
            for name in _metric_schema(scope)
        }
    )


def _metric_schema(scope: str) -> dict[str, str]:
    return {f"overlaps_{scope}": "long", f"concurrency_{scope}": "double"}


def _has_resource(columns: Sequence[str]) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in columns) or "TRUE"


def _sweep_groups(
    df: DataFrame, keys: Sequence[str], sweep_fn, extra_fields: dict[str, str]
) -> DataFrame:
    schema = StructType(list(df.schema))
    for name, data_type in extra_fields.items():
        schema.add(name, data_type)
    return sort_groups_within_partitions(df, keys).mapInArrow(
        partial(sweep_fn, keys=keys), schema
    )


def _repartition_and_measure(
    intervals: DataFrame, keys: Sequence[str], scopes: Scopes
) -> DataFrame:
    return _measure_within_partitions(intervals.repartition(*keys), keys, scopes)


def _measure_within_partitions(
    intervals: DataFrame, keys: Sequence[str], scopes: Scopes
) -> DataFrame:
    metric_fields = {
        name: data_type
        for scope in scopes
        for name, data_type in _metric_schema(scope).items()
    }
    return _sweep_groups(
        intervals, keys, partial(sweep.measure_groups, scopes=scopes), metric_fields
    )


def _measure_by_period(
    intervals: DataFrame, keys: Sequence[str], scopes: Scopes, row_id: Sequence[str]
) -> DataFrame:
    """Split groups into periods and measure each interval in the period where it begins.

    An interval is replicated as a peer to at most one other period. It can only affect intervals
    that begin no later than its end and less than the maximum length before its begin.
    """
    begin = col("begin")
    end = col("end")
    max_length = col("_longest")
    length = greatest(end - begin, lit(1))
    max_lengths = intervals.groupBy(*keys).agg(F.max(length).alias("_longest"))

    def period_index(time: Column) -> Column:
        return int_div(int_div(time, max_length), PERIOD_LENGTHS)

    earliest = coalesce(try_subtract(begin, max_length), lit(-(2**63)))
    periods = sequence(period_index(earliest), period_index(greatest(begin, end)))
    exploded = (
        lookup(intervals, stage(max_lengths), keys)
        .withColumn("_period", explode(periods))
        .withColumn("_is_own", col("_period") == period_index(begin))
        .withColumn("slices", expr("IF(_is_own, slices, 1)"))
        .drop("_longest")
    )
    period_keys = [*keys, "_period"]
    period_row_id = [*row_id, "_period"]
    measured = apply_by_group_size(
        exploded,
        period_keys,
        light=partial(_repartition_and_measure, keys=period_keys, scopes=scopes),
        heavy=partial(
            _measure_by_scope, keys=period_keys, scopes=scopes, row_id=period_row_id
        ),
    )
    return measured.where("_is_own").drop("_period", "_is_own")


def _measure_by_scope(
    intervals: DataFrame, keys: Sequence[str], scopes: Scopes, row_id: Sequence[str]
) -> DataFrame:
    resource_columns = sorted(
        {name for columns in scopes.values() for name in columns} - set(keys)
    )

    def build_scope_struct(scope: str, columns: Sequence[str]) -> Column:
        fields = (
            when(lit(name in columns), col(name)).alias(name)
            for name in resource_columns
        )
        return when(
            expr(_has_resource(columns)), struct(lit(scope).alias("scope"), *fields)
        )

    exploded = intervals.select(
        *dict.fromkeys([*row_id, *keys, "begin", "end", "slices"]),
        inline(
            array(
                *(
                    build_scope_struct(scope, columns)
                    for scope, columns in scopes.items()
                )
            )
        ),
    ).where("scope IS NOT NULL")

    peer_keys = [*keys, "scope", *resource_columns]
    measured = apply_by_group_size(
        exploded,
        peer_keys,
        light=partial(_repartition_and_measure, keys=peer_keys, scopes={"here": ()}),
        heavy=partial(_measure_by_tile, keys=peer_keys),
    )
    pivoted = measured.groupBy(*row_id).agg(
        *(
            F.max(when(col("scope") == scope, col(source_col))).alias(name)
            for scope in scopes
            for source_col, name in zip(
                _metric_schema("here"), _metric_schema(scope), strict=True
            )
        )
    )
    return intervals.join(pivoted, list(row_id), "left")


def _measure_by_tile(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Measure overlap per tile, collapsing identical intervals into one weighted row to limit skew.

    Intervals are replicated across tiles, so the wide key is first replaced by a surrogate key.
    """
    resources = intervals.select(*keys).distinct()
    resources = stage(resources.withColumn("resource", monotonically_increasing_id()))
    intervals = lookup(intervals, resources, keys)
    interval_keys = ["begin", "end", "slices", "resource"]
    weighted = stage(intervals.groupBy(*interval_keys).agg(count("*").alias("weight")))
    tiled_intervals = stage(
        _explode_to_tiles(
            lookup(weighted, stage(_compute_tile_layout(weighted)), ["resource"])
        )
    )

    partial_metrics = _sweep_groups(
        lookup(
            tiled_intervals, _totals_before_tiles(tiled_intervals), TILE_KEY
        ).repartition(*TILE_KEY),
        TILE_KEY,
        sweep.measure_tiles,
        {"overlaps": "long", "shares": "double", "entering": "long", "leaving": "long"},
    )

    cross_tile_count = col("entering") + lag("leaving").over(
        Window.partitionBy(*interval_keys).orderBy("tile")
    )
    measured = (
        partial_metrics.withColumn(
            "shares", col("shares") + zeroifnull(try_divide(lit(1), cross_tile_count))
        )
        .groupBy(*interval_keys)
        .agg(F.sum("overlaps").alias("overlaps_here"), F.sum("shares").alias("shares"))
        .withColumn(
            "concurrency_here",
            expr("IF(slices > 1, slices / shares, greatest(overlaps_here, 1))"),
        )
        .drop("shares")
    )
    return lookup(intervals, measured, interval_keys).drop("resource")


def _slice_bound(slice_number: Column) -> Column:
    """Return the end of the given slice, rounded up to an integer. Bound 0 is ``begin``."""
    length = col("end") - col("begin")
    slices = col("slices")
    remainder_offset = int_div(slice_number * (length % slices) + slices - 1, slices)
    return col("begin") + slice_number * int_div(length, slices) + remainder_offset


def _compute_tile_layout(intervals: DataFrame) -> DataFrame:
    """Compute each resource's tile origin, and a width at which its densest tile fits in a task."""
    capacity = lit(get_max_group_rows(intervals.sparkSession) * DENSITY_SPAN)
    return (
        explode_range(intervals, "number", lit(0), col("slices"))
        .groupBy("resource", int_div(_slice_bound(col("number")), DENSITY_SPAN))
        .agg(count("*").alias("bounds"), F.min("begin").alias("begin"))
        .groupBy("resource")
        .agg(
            (F.min("begin") - 1).alias("origin"),
            greatest(int_div(capacity, F.max("bounds")), lit(1)).alias("width"),
        )
    )


def _explode_to_tiles(intervals: DataFrame) -> DataFrame:
    """Replicate each interval to the tiles of its slice bounds, or to all it spans if inverted.

    A tile is identified by its start. No interval begins before the origin, so all earlier time
    is a single tile, which receives the inverted intervals that end there.
    """
    origin = col("origin")
    width = col("width")
    number = col("number")
    begin, end = col("begin"), col("end")

    def tile_index(time: Column) -> Column:
        return when(time < origin, -1).otherwise(int_div(time - origin, width))

    def tile_index_at_step(step: Column) -> Column:
        return when(end < begin, tile_index(end) + step).otherwise(
            tile_index(_slice_bound(step))
        )

    steps = when(end < begin, tile_index(begin) - tile_index(end)).otherwise(
        col("slices")
    )
    index = col("index")
    return (
        explode_range(intervals, "number", lit(0), steps)
        .withColumn("index", tile_index_at_step(number))
        .where((number == 0) | (index != tile_index_at_step(number - 1)))
        .withColumn("tile", when(index < 0, -(2**63)).otherwise(origin + index * width))
        .withColumn("tile_stop", origin + (index + 1) * width)
        .drop("origin", "width", "number", "index")
    )


def _totals_before_tiles(tiled_intervals: DataFrame) -> DataFrame:
    def sum_weights_in_tile(endpoint: str) -> Column:
        return expr(
            f"sum(IF(tile <= {endpoint} AND {endpoint} < tile_stop, weight, 0))"
        )

    tiles = tiled_intervals.groupBy(*TILE_KEY).agg(
        sum_weights_in_tile("begin").alias("begins"),
        sum_weights_in_tile("`end`").alias("ends"),
    )
    sums = {"begun": col("begins"), "ended": col("ends")}
    return stage(
        with_running_totals(stage(tiles), ["resource"], ["tile"], sums).selectExpr(
            *TILE_KEY, "begun - begins AS begun_before", "ended - ends AS ended_before"
        )
    )
