"""Queries for the standard report: nine questions about duration, demand, tipping and weather."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    broadcast,
    col,
    count,
    desc,
    lit,
    row_number,
)

from rainfare.functions.numbers import round_half_away, round_half_even
from rainfare.functions.trips import DISTANCE_BUCKETS, duration_seconds
from rainfare.operators import stats
from rainfare.operators.marts import SLOT_KEYS, slot_totals
from rainfare.operators.ranking import with_row_rank
from rainfare.operators.totals import mean_from_totals, sums_and_counts, weighted_mean

# Values outside these inclusive ranges are treated as outliers.
TYPICAL_DURATION_FILTER = "trip_duration_minutes BETWEEN 1 AND 60"
TYPICAL_DISTANCE_FILTER = "trip_distance BETWEEN 0.5 AND 25"
TYPICAL_TIP_FILTER = "tip_percentage BETWEEN 0 AND 100"

HAS_WEATHER_FILTER = "weather_category IS NOT NULL"


def duration_histogram(trips: DataFrame, bins: int = 60) -> DataFrame:
    """Count non-outlier durations in equal-width bins from the minimum to the maximum, with edges in minutes."""
    counts = stats.histogram(
        trips.filter(TYPICAL_DURATION_FILTER), duration_seconds(), bins, padding=30
    )
    in_minutes = counts.selectExpr("bin", "bin_start / 60", "bin_end / 60", "count")
    return in_minutes.toDF("bin", "bin_start", "bin_end", "nb_trips").orderBy("bin")


def duration_stats(trips: DataFrame) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of non-outlier durations, in minutes."""
    summary = stats.describe(trips.filter(TYPICAL_DURATION_FILTER), duration_seconds())
    minute_columns = [
        round_half_even(col(name) / 60).alias(f"{name}_minutes")
        for name in summary.columns[1:]
    ]
    return summary.select(col("count").alias("nb_trips"), *minute_columns)


def tips_by_distance(trips: DataFrame) -> DataFrame:
    """Compute mean tips per distance bucket, shortest first, excluding tip outliers."""
    per_bucket = (
        trips.filter(TYPICAL_TIP_FILTER)
        .groupBy("distance_bucket")
        .agg(
            round_half_away(avg("tip_percentage")).alias("avg_tip_pct"),
            round_half_away(avg("tip_amount")).alias("avg_tip_amount"),
            count("*").alias("nb_trips"),
        )
    )
    return per_bucket.orderBy(
        array_position(lit(list(DISTANCE_BUCKETS)), col("distance_bucket"))
    )


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Count trips per pickup hour. `is_peak` marks the busiest hour, or the earliest one on a tie."""
    counts = trips.groupBy("pickup_hour").agg(count("*").alias("nb_trips"))
    rank_window = Window.orderBy(desc("nb_trips"), "pickup_hour")
    return counts.withColumn("is_peak", row_number().over(rank_window) == 1).orderBy(
        "pickup_hour"
    )


def select_distance_tip_points(trips: DataFrame) -> DataFrame:
    """Select trips for the distance and tip comparison, excluding outliers in either measure."""
    return trips.filter(TYPICAL_DISTANCE_FILTER).filter(TYPICAL_TIP_FILTER)


def distance_tip_correlation(trips: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of distance and tip percentage over all `select_distance_tip_points` rows."""
    coefficient = round_half_away(
        stats.correlation("trip_distance", "tip_percentage"), 4
    )
    return select_distance_tip_points(trips).agg(
        count("*").alias("nb_trips"), coefficient.alias("correlation")
    )


def distance_tip_density(trips: DataFrame, across: int = 40) -> DataFrame:
    """Count all `select_distance_tip_points` rows in hexagonal bins."""
    cells = stats.compute_hexbin_counts(
        select_distance_tip_points(trips), "trip_distance", "tip_percentage", across
    )
    return cells.selectExpr(
        "cell_x",
        "cell_y",
        "centre_x AS centre_distance",
        "centre_y AS centre_tip_pct",
        "count AS nb_trips",
    )


def aggregate_trip_weather_pairs(
    trips: DataFrame, observations: DataFrame
) -> DataFrame:
    """Aggregate trip-observation pairs per slot and category without running the many-to-many join.

    That join grows with the product of both tables, so its counts and means are derived from each side's totals:
    trips are weighted by `nb_observations`, observations by `nb_trips`, and `nb_pairs` is the product.
    Pair counts can overflow a 64-bit integer, so they use exact 38-digit decimals.
    """
    weather_totals = observations.groupBy(*SLOT_KEYS, "weather_category").agg(
        count("*").alias("nb_observations"),
        *sums_and_counts(["temperature", "wind_speed"]),
    )
    pairs = weather_totals.join(broadcast(slot_totals(trips)), SLOT_KEYS)
    return pairs.withColumn(
        "nb_pairs", col("nb_trips").cast("decimal(18, 0)") * col("nb_observations")
    )


def peak_hours_temperature(
    trips: DataFrame, observations: DataFrame, hours: int = 10
) -> DataFrame:
    """Compute the mean temperature for the hours with the most trip-observation pairs. `nb_trips` counts pairs."""
    per_hour = (
        aggregate_trip_weather_pairs(trips, observations)
        .groupBy("pickup_hour")
        .agg(
            F.sum("nb_pairs").alias("nb_trips"),
            round_half_away(mean_from_totals("temperature", times="nb_trips"), 1).alias(
                "avg_temp_c"
            ),
        )
    )
    return with_row_rank(per_hour, desc("nb_trips"), "pickup_hour").filter(
        col("row_rank") <= hours
    )


def weather_impact(trips: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute volume and mean wind speed, duration and tip per weather category over trip-observation pairs."""
    per_category = (
        aggregate_trip_weather_pairs(trips, observations)
        .groupBy("weather_category")
        .agg(
            F.sum("nb_pairs").alias("nb_trips"),
            round_half_away(mean_from_totals("wind_speed", times="nb_trips")).alias(
                "avg_wind_speed"
            ),
            round_half_away(
                mean_from_totals("trip_duration_minutes", times="nb_observations")
            ).alias("avg_duration"),
            round_half_away(
                mean_from_totals("tip_percentage", times="nb_observations")
            ).alias("avg_tip_pct"),
        )
    )
    return with_row_rank(per_category, desc("nb_trips"), "weather_category")


def behaviour_by_weather(summary: DataFrame) -> DataFrame:
    """Roll up the summary mart by weather category, using unweighted means of the hourly averages.

    `avg_fare` is based on the total amount, including tips and surcharges.
    """
    per_category = (
        summary.filter(HAS_WEATHER_FILTER)
        .groupBy("weather_category")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            round_half_away(avg("avg_trip_duration_minutes")).alias("avg_duration"),
            round_half_away(avg("avg_tip_percentage")).alias("avg_tip_pct"),
            round_half_away(avg("avg_total_amount")).alias("avg_fare"),
        )
    )
    return with_row_rank(per_category, desc("total_trips"), "weather_category")


def high_value_zones_by_hour(zones: DataFrame, zone_hours: DataFrame) -> DataFrame:
    """Count high-value zones with a pickup in each hour and average their overall tip percentages.

    The average is weighted by that hour's trips. `zone_hours` holds `nb_trips` per pickup zone and hour.
    """
    active_zones = zone_hours.join(
        zones.select("pu_location_id", "avg_tip_percentage"), "pu_location_id"
    )
    per_hour = active_zones.groupBy("pickup_hour").agg(
        count("*").alias("nb_zones_hv"),
        round_half_away(weighted_mean("avg_tip_percentage", "nb_trips")).alias(
            "avg_tip_pct"
        ),
    )
    return per_hour.orderBy("pickup_hour")


def tips_by_weather(enriched: DataFrame) -> DataFrame:
    """Compute mean tips and total amounts per weather category, excluding tip outliers. Highest tip rate first."""
    per_category = (
        enriched.filter(HAS_WEATHER_FILTER)
        .filter(TYPICAL_TIP_FILTER)
        .groupBy("weather_category")
        .agg(
            round_half_away(avg("tip_percentage")).alias("avg_tip_pct"),
            round_half_away(avg("tip_amount")).alias("avg_tip_amount"),
            round_half_away(avg("total_amount")).alias("avg_total"),
            count("*").alias("nb_trips"),
        )
    )
    return with_row_rank(per_category, desc("avg_tip_pct"), "weather_category")
