"""Derived columns for taxi trip records."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    try_divide,
    try_element_at,
    when,
)

from rainfare.functions.times import epoch_seconds

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Labels for the meter's payment type codes.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Distance buckets and their inclusive upper bounds. Distances are bucketed as recorded, without unit conversion.
DISTANCE_BUCKETS = {"0-2km": 2.0, "2-5km": 5.0, ">5km": float("inf")}


@cache
def pickup_second() -> Column:
    """Return the pickup time as `epoch_seconds`, for raw or cleaned trips."""
    return epoch_seconds(col(PICKUP))


@cache
def duration_seconds() -> Column:
    """Return the wall-clock duration of raw or cleaned trips, with pickup and drop-off floored to whole seconds."""
    return epoch_seconds(col(DROPOFF)) - pickup_second()


def distance_bucket(distance: Column) -> Column:
    """Return the label of the first bucket whose upper bound is at least `distance`."""
    return coalesce(
        *(when(distance <= upper, label) for label, upper in DISTANCE_BUCKETS.items())
    )


def payment_label(code: Column) -> Column:
    """Look up the label for a payment code; return null for unmapped codes."""
    labels = map_from_arrays(
        lit(list(PAYMENT_LABELS)), lit(list(PAYMENT_LABELS.values()))
    )
    return try_element_at(labels, code)


def tip_percentage(tip: Column, fare: Column) -> Column:
    """Return the tip as a percentage of the fare, at the 32-bit precision that the fact table stores."""
    return (try_divide(tip, fare) * 100).cast("float").cast("double")
