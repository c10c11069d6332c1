"""Queries that answer the questions in the recurring analytics report."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.frames import with_bigint_counts
from rainfare.jobs import reports
from rainfare.operators import marts, questions
from rainfare.operators.totals import aggregate_trip_totals
from rainfare.plans.common import (
    LOAD_TIME,
    enriched_trips,
    compute_hourly_summary,
    create_temp_warehouse,
    observations,
    read_raw_trips,
    read_snapshots,
    valid_trips,
)
from rainfare.sources.scratch import materialize, create_scratch_folder


def duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute a histogram of trip durations between 1 and 60 minutes."""
    return questions.duration_histogram(valid_trips(spark, tables_dir))


def duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean, spread and quartiles of trip durations between 1 and 60 minutes."""
    return questions.duration_stats(valid_trips(spark, tables_dir))


def tips_by_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize tips by trip distance."""
    return questions.tips_by_distance(valid_trips(spark, tables_dir))


def trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize trip volume by hour of day to identify peak hours."""
    return questions.trips_by_hour(valid_trips(spark, tables_dir))


def distance_tip_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the correlation between trip distance and tip percentage."""
    return questions.distance_tip_correlation(valid_trips(spark, tables_dir))


def distance_tip_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the joint distribution of trip distance and tip percentage."""
    return questions.distance_tip_density(valid_trips(spark, tables_dir))


def peak_hours_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the temperature during the ten busiest hours."""
    result_df = questions.peak_hours_temperature(
        valid_trips(spark, tables_dir), observations(spark, tables_dir)
    )
    return with_bigint_counts(result_df, "nb_trips")


def weather_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare trip volume, wind, duration and tips across weather categories."""
    result_df = questions.weather_impact(
        valid_trips(spark, tables_dir), observations(spark, tables_dir)
    )
    return with_bigint_counts(result_df, "nb_trips")


def behaviour_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute average hourly trip metrics by weather category."""
    return questions.behaviour_by_weather(compute_hourly_summary(spark, tables_dir))


def high_value_zones_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the active high-value zones by hour of day."""
    zone_hours_df = materialize(
        aggregate_trip_totals(
            valid_trips(spark, tables_dir), "pu_location_id", "pickup_hour"
        )
    )
    high_value_zones_df = marts.compute_zone_metrics(zone_hours_df).filter(
        marts.DEFAULT_THRESHOLDS.exceeded()
    )
    return questions.high_value_zones_by_hour(high_value_zones_df, zone_hours_df)


def tips_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize tips by weather category."""
    return questions.tips_by_weather(enriched_trips(spark, tables_dir))
