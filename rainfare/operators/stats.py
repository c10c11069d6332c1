"""Descriptive statistics for any column, computed from partial aggregates without collecting rows to the driver."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    covar_pop,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_entries,
    rint,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    try_element_at,
    when,
)

_HEXAGON_TIE_MARGIN = 1e-11


def fill_missing_counts(
    counts: DataFrame, keys: Sequence[str], index_col: str, positions: range
) -> DataFrame:
    """Return one row per key and position, zero-filling the value columns for positions missing from `counts`.

    `counts` must have at most one row per key and `index_col`, so a group is never larger than `positions`.
    """
    value_cols = [name for name in counts.columns if name not in (*keys, index_col)]
    entries = collect_list(struct(col(index_col).cast("int"), struct(*value_cols)))
    all_positions = explode(sequence(lit(positions[0]), lit(positions[-1]))).alias(
        index_col
    )
    expanded = (
        counts.groupBy(*keys)
        .agg(map_from_entries(entries).alias("known"))
        .select("*", all_positions)
    )
    entry = try_element_at("known", index_col)
    return expanded.select(
        *keys,
        index_col,
        *(coalesce(entry[name], lit(0)).alias(name) for name in value_cols),
    )


def histogram(df: DataFrame, value: Column, num_bins: int, padding: int) -> DataFrame:
    """Compute an equal-width histogram of a low-cardinality integer column between its min and max.

    Returns a 1-based `bin`, `bin_start`, `bin_end` and `count`, or no rows if there are no non-null values. Bins are
    right-open except for the last, which is closed. If min equals max, both bounds are extended by `padding`.
    """
    counts = df.groupBy(value.alias("value")).count().filter("value IS NOT NULL")
    min_value, max_value = (
        agg_func("value").over(Window.partitionBy()) for agg_func in (F.min, F.max)
    )
    margin = when(min_value == max_value, padding).otherwise(0)
    with_bounds = counts.withColumns(
        {"low": min_value - margin, "high": max_value + margin}
    )
    bin_number = expr(
        f"least({num_bins}, {num_bins} * (value - low) DIV (high - low) + 1)"
    ).alias("bin")
    binned = with_bounds.groupBy("low", "high", bin_number).agg(
        F.sum("count").alias("count")
    )
    return fill_missing_counts(
        binned, ["low", "high"], "bin", range(1, num_bins + 1)
    ).selectExpr(
        "bin",
        f"low + (high - low) * (bin - 1) / {num_bins} AS bin_start",
        f"low + (high - low) * bin / {num_bins} AS bin_end",
        "count",
    )


def with_sorted_positions(
    counts: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Prepare a frequency table with a `count` per key and value for `value_at` and `exact_quantile`.

    Adds `group_size`, the key's total row count, and `rows_through`, the cumulative count including this value.
    The window processes one row per distinct value, so skew in a key's row count adds no cost.
    """
    key_window = Window.partitionBy(*keys).orderBy(value_col)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.withColumns(
        {
            "group_size": F.sum("count").over(full_window),
            "rows_through": F.sum("count").over(cumulative_window),
        }
    )


def value_at(value_col: str, position: Column) -> Column:
    """Return an aggregate expression for the value at a zero-based position in the sorted group."""
    return F.min(when(col("rows_through") > position, col(value_col)))


def exact_quantile(value_col: str, fraction: float) -> Column:
    """Return an aggregate expression for the quantile, linearly interpolated at position `fraction * (n - 1)`."""
    position = (col("group_size") - 1) * fraction
    lower = value_at(value_col, floor(position))
    upper = value_at(value_col, ceil(position))
    return lower + (upper - lower) * F.max(position % 1)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Compute `count` and the named quantiles of a non-null, low-cardinality column per key."""
    with_positions = with_sorted_positions(
        df.groupBy(*keys, value_col).count(), keys, value_col
    )
    quantiles = [
        exact_quantile(value_col, fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return with_positions.groupBy(*keys).agg(F.sum("count").alias("count"), *quantiles)


def describe(df: DataFrame, value: Column) -> DataFrame:
    """Summarize a low-cardinality column in one row: count, mean, std, min, p25, p50, p75 and max."""
    counts = (
        df.groupBy(value.cast("double").alias("value"))
        .count()
        .filter("value IS NOT NULL")
    )
    with_mean = counts.selectExpr(
        "*", "sum(value * count) OVER () / sum(count) OVER () AS centre"
    )
    return with_sorted_positions(with_mean, [], "value").agg(
        expr("coalesce(sum(count), 0) AS count"),
        F.max("centre").alias("mean"),
        expr(
            "sqrt(try_divide(sum(count * pow(value - centre, 2)), sum(count) - 1)) AS std"
        ),
        F.min("value").alias("min"),
        *(
            exact_quantile("value", percentile / 100).alias(f"p{percentile}")
            for percentile in (25, 50, 75)
        ),
        F.max("value").alias("max"),
    )


def has_multiple_values(column: str) -> Column:
    """Return an aggregate check that a column is not constant, avoiding the rounding error of a variance test."""
    return F.min(column) < F.max(column)


def correlation(x: str, y: str) -> Column:
    """Return an aggregate Pearson correlation of two non-null columns, which is null if either is constant."""
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    return when(has_multiple_values(x) & has_multiple_values(y), coefficient)


def compute_hexbin_counts(points: DataFrame, x: str, y: str, x_bins: int) -> DataFrame:
    """Count points in a hexagonal grid that covers their bounding box and is `x_bins` cells wide.

    The centres form two interleaved lattices, and each point is assigned to the nearer of its two candidates
    (Carr et al., "Scatterplot Matrix Techniques for Large N", 1987). `cell_x` and `cell_y` are in half-cell
    units; `centre_x` and `centre_y` are in data units. Empty cells are omitted.
    """
    y_bins = math.floor(x_bins / math.sqrt(3))
    bounds = points.agg(F.min(x), F.max(x), F.min(y), F.max(y)).first()
    min_x, max_x, min_y, max_y = (bound or 0.0 for bound in bounds)
    u = (col(x) - min_x) / (max_x - min_x or 1.0) * x_bins
    v = (col(y) - min_y) / (max_y - min_y or 1.0) * y_bins
    scaled = points.select(u.alias("u"), v.alias("v"))

    def squared_distance(centre: tuple[Column, Column]) -> Column:
        du = col("u") - centre[0]
        dv = col("v") - centre[1]
        return du * du + 3 * (dv * dv)

    corner = (rint("u"), rint("v"))
    midpoint = (
        least(floor("u"), lit(x_bins - 1)) + 0.5,
        least(floor("v"), lit(y_bins - 1)) + 0.5,
    )
    is_corner_closer = (
        squared_distance(midpoint) - squared_distance(corner) > _HEXAGON_TIE_MARGIN
    )
    cell_coords = [
        (when(is_corner_closer, corner[axis]).otherwise(midpoint[axis]) * 2)
        .cast("int")
        .alias(name)
        for axis, name in enumerate(("cell_x", "cell_y"))
    ]
    return (
        scaled.groupBy(*cell_coords)
        .count()
        .withColumn("centre_x", col("cell_x") / (2 * x_bins) * (max_x - min_x) + min_x)
        .withColumn("centre_y", col("cell_y") / (2 * y_bins) * (max_y - min_y) + min_y)
    )
