"""Approximate queries based on samples or sketches."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.functions.trips import PICKUP
from rainfare.operators import sampling, sketches
from rainfare.operators.questions import select_distance_tip_points
from rainfare.plans.common import (
    RAW_ZONE_COLUMNS,
    create_temp_warehouse,
    read_raw_trips,
    valid_trips,
)


def distance_tip_sample(
    spark: SparkSession, tables_dir: str, limit: int = 50_000
) -> DataFrame:
    """Return the earliest `limit` (distance, tip) points as a deterministic sample for plotting."""
    points_df = select_distance_tip_points(valid_trips(spark, tables_dir))
    return sampling.get_earliest_rows(
        points_df.select(PICKUP, "trip_distance", "tip_percentage"), PICKUP, limit
    )


def stratified_trip_sample(
    spark: SparkSession, tables_dir: str, seed: int = 42
) -> DataFrame:
    """Return a reproducible, weighted 1% sample of trips, stratified by pickup hour."""
    trips_df = valid_trips(spark, tables_dir).withColumnsRenamed(RAW_ZONE_COLUMNS)
    output_columns = [
        "pickup_hour",
        PICKUP,
        "pulocationid",
        "trip_distance",
        "tip_amount",
        "trip_duration_minutes",
    ]
    return sampling.stratified_sample(
        trips_df.select(output_columns), "pickup_hour", one_in=100, seed=seed
    )


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of trip duration per pickup zone."""
    return sketches.estimate_zone_duration_quantiles(valid_trips(spark, tables_dir))


def approx_heavy_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find heavy-hitter routes (at least 1 in 500 trips) using bounded memory."""
    return sketches.find_heavy_hitter_routes(valid_trips(spark, tables_dir))
