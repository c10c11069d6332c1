"""Queries that measure weather effects on demand and tips."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.frames import with_bigint_counts
from rainfare.functions.trips import PICKUP
from rainfare.operators import weather_effects
from rainfare.plans.common import enriched_trips, observations, slots, valid_trips


def _count_trips_by_observed_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_effects.count_trips_by_observed_hour(
        valid_trips(spark, tables_dir), observations(spark, tables_dir)
    )


def slot_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the fan-out of joining trips to individual observations in each (hour, weekday) slot."""
    counts_df = weather_effects.slot_pair_counts(
        valid_trips(spark, tables_dir), observations(spark, tables_dir)
    )
    return with_bigint_counts(counts_df, "nb_pairs", "nb_same_date_pairs")


def weekday_shift_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the trips joined to the next weekday's weather when observations encode Sunday as 0."""
    return weather_effects.weekday_shift_impact(
        valid_trips(spark, tables_dir), slots(spark, tables_dir)
    )


def slot_weather_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how often a trip's weather category in the marts matches the observed weather for its hour."""
    return weather_effects.compute_slot_weather_accuracy(
        _count_trips_by_observed_hour(spark, tables_dir), slots(spark, tables_dir)
    )


def trip_weather_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As-of join each valid trip to the latest observation in the three hours before pickup."""
    trips_df = valid_trips(spark, tables_dir).selectExpr(
        PICKUP, "pu_location_id AS pulocationid", "total_amount"
    )
    return weather_effects.with_observed_weather(
        trips_df, observations(spark, tables_dir)
    )


def demand_rate_by_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute trips per observed hour by weather category, so rare weather is not mistaken for low demand."""
    return weather_effects.compute_demand_rate_by_weather(
        _count_trips_by_observed_hour(spark, tables_dir)
    )


def weather_demand_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the multiplicative effect of weather on hourly demand, controlling for hour and weekday."""
    return weather_effects.fit_demand_effects(
        _count_trips_by_observed_hour(spark, tables_dir)
    )


def tip_factor_strength(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the variance in tips explained by weather, distance, hour, payment type and zone."""
    return weather_effects.tip_factor_strength(enriched_trips(spark, tables_dir))


def tip_weather_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test whether tip differences between weather categories are statistically significant."""
    return weather_effects.tip_weather_significance(enriched_trips(spark, tables_dir))
