"""Clean raw meter records into fact table rows using one filter and one projection, with no shuffle."""

from collections.abc import Sequence
from datetime import datetime
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from rainfare.functions.times import day_of_week, hour_of_day, load_time_column
from rainfare.functions.trips import (
    DROPOFF,
    PICKUP,
    distance_bucket,
    duration_seconds,
    payment_label,
    pickup_second,
    tip_percentage,
)
from rainfare.operators.conform import conform_to_schema
from rainfare.schemas import FACT_TRIPS, RAW_TRIPS

MAX_TRIP_MINUTES = 300

# Defaults for columns that may be missing from a monthly file. The congestion fee is 0 for files that predate it.
_OPTIONAL_COLUMNS = {
    "cbd_congestion_fee": 0.0,
    "airport_fee": None,
    "source_month": None,
}


def conform_raw_trips(*raw_dfs: DataFrame) -> DataFrame:
    """Conform raw trips of any schema version to the current raw schema and union them.

    Each input is conformed separately, so a missing fee column can be distinguished from a null fee.
    """
    return reduce(
        DataFrame.unionByName,
        (conform_to_schema(df, RAW_TRIPS, _OPTIONAL_COLUMNS) for df in raw_dfs),
    )


@cache
def _validation_rules() -> dict[str, Column]:
    """Return the ordered conditions a valid trip must satisfy, keyed by rejection reason."""
    return {
        "missing_pickup": col(PICKUP).isNotNull(),
        "missing_dropoff": col(DROPOFF).isNotNull(),
        "bad_fare": col("fare_amount") > 0,
        "bad_distance": col("trip_distance") > 0,
        "too_short": duration_seconds() > 0,
        "too_long": duration_seconds() < MAX_TRIP_MINUTES * 60,
    }


@cache
def is_valid_trip() -> Column:
    """Return a predicate that is true if a trip passes every validation rule, and false or null otherwise."""
    return reduce(and_, _validation_rules().values())


@cache
def _fact_columns() -> tuple[Column, ...]:
    derived = {
        "vendor_id": col("vendorid"),
        "rate_code_id": col("ratecodeid"),
        "pu_location_id": col("pulocationid"),
        "do_location_id": col("dolocationid"),
        "trip_duration_minutes": duration_seconds() / 60,
        "distance_bucket": distance_bucket(col("trip_distance")),
        "payment_label": payment_label(col("payment_type")),
        "tip_percentage": tip_percentage(col("tip_amount"), col("fare_amount")),
        "pickup_hour": hour_of_day(pickup_second()),
        "pickup_day_of_week": day_of_week(pickup_second()),
    }
    column_names = [name for name in FACT_TRIPS.names if name != "ingested_at"]
    return tuple(
        derived[name].alias(name) if name in derived else col(name)
        for name in column_names
    )


def clean_trips(
    raw_trips: DataFrame, load_time: datetime | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return valid trips with the fact table columns, `source_month`, and any raw columns listed in `keep`.

    Rows are not deduplicated.
    """
    valid_trips = conform_raw_trips(raw_trips).filter(is_valid_trip())
    return valid_trips.select(
        *_fact_columns(),
        load_time_column(load_time).alias("ingested_at"),
        "source_month",
        *keep
    )


def rejected_trips(raw_trips: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_trips` drops, with the first failed validation rule as `reason`."""
    reasons = [
        when(condition, None).otherwise(reason)
        for reason, condition in _validation_rules().items()
    ]
    return (
        conform_raw_trips(raw_trips)
        .withColumn("reason", coalesce(*reasons))
        .filter("reason IS NOT NULL")
    )
