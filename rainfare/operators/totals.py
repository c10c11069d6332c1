"""Additive sums and counts that can be rolled up into means at any coarser grain.

Pre-aggregating trips lets joins, refreshes and streams work on a few hundred rows.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

TRIP_MEASURES = (
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
    "tip_percentage",
    "total_amount",
)


@cache
def _sum_and_count(measure: str) -> tuple[Column, Column]:
    return F.sum(measure).alias(f"sum_{measure}"), count(measure).alias(
        f"count_{measure}"
    )


def sums_and_counts(measures: Iterable[str]) -> list[Column]:
    """Return the aggregate expressions `sum_<measure>` and `count_<measure>` over each measure's non-null values."""
    return [aggregate for measure in measures for aggregate in _sum_and_count(measure)]


def aggregate_trip_totals(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute `nb_trips` and the sum and count of each trip measure per key."""
    return trips.groupBy(*keys).agg(
        count("*").alias("nb_trips"), *sums_and_counts(TRIP_MEASURES)
    )


def mean_from_totals(measure: str, times: str = "1") -> Column:
    """Return an aggregate mean of a measure from its sums and counts, which is null if it has no values.

    `times` names a column holding the frequency weight of each pre-aggregated row.
    """
    weight = f"CAST({times} AS DOUBLE)"
    return expr(
        f"try_divide(sum(sum_{measure} * {weight}), sum(count_{measure} * {weight}))"
    )


def weighted_mean(value: str, weight: str) -> Column:
    """Return an aggregate mean of a column's non-null values, weighted by another column."""
    return expr(
        f"try_divide(sum({value} * {weight}), sum({weight}) FILTER (WHERE {value} IS NOT NULL))"
    )
