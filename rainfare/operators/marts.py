"""Data marts: weather-enriched trips, the hourly summary and high-value zones.

A slot is an (hour of day, day of week) pair, independent of the date. There are only 168, so a table keyed
by slot is always small enough to broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, broadcast, col

from rainfare.functions.numbers import round_half_away, round_float_noise
from rainfare.functions.trips import DROPOFF, PICKUP
from rainfare.operators.lookup import join_lookup
from rainfare.operators.ranking import with_row_rank
from rainfare.operators.totals import (
    TRIP_MEASURES,
    mean_from_totals,
    aggregate_trip_totals,
    weighted_mean,
)

SLOT_KEYS = ["pickup_hour", "day_of_week"]

_WEATHER_MEASURES = ("temperature", "feels_like", "humidity", "wind_speed")
_WEATHER_LABELS = ("weather_main", "weather_description", "weather_category")
_ENRICHED_TRIP_COLUMNS = (
    PICKUP,
    DROPOFF,
    "passenger_count",
    "trip_distance",
    "distance_bucket",
    "trip_duration_minutes",
    "pickup_hour",
    "pickup_day_of_week",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
    "tip_amount",
    "tip_percentage",
    "total_amount",
    "payment_label",
)


def weather_slots(observations: DataFrame) -> DataFrame:
    """Aggregate observations by slot, taking the mean of each measure and the alphabetical maximum of each label.

    Labels are aggregated independently. For the category, the maximum is the worst weather observed.
    Observations without a timestamp are grouped into one row with a null slot.
    """
    means = [avg(name).alias(name) for name in _WEATHER_MEASURES]
    return observations.groupBy(SLOT_KEYS).agg(
        *means, *(F.max(name).alias(name) for name in _WEATHER_LABELS)
    )


def enrich_trips(trips: DataFrame, slot_weather: DataFrame) -> DataFrame:
    """Left join trips to `weather_slots` on the pickup slot, using a broadcast to avoid shuffling trips."""
    keyed_trips = trips.withColumn("day_of_week", col("pickup_day_of_week"))
    joined = keyed_trips.join(broadcast(slot_weather), SLOT_KEYS, "left")
    return joined.select(*_ENRICHED_TRIP_COLUMNS, *_WEATHER_MEASURES, *_WEATHER_LABELS)


def slot_totals(trips: DataFrame, *more_keys: Column | str) -> DataFrame:
    """Aggregate trip totals by pickup slot and `more_keys`."""
    return aggregate_trip_totals(
        trips, "pickup_hour", col("pickup_day_of_week").alias("day_of_week"), *more_keys
    )


def build_hourly_summary(totals: DataFrame, slot_weather: DataFrame) -> DataFrame:
    """Compute trip counts and means per pickup hour and weather category from `slot_totals` and `weather_slots`.

    Trips whose slot has no weather are summarized under the null category.
    """
    return _summarize(totals.join(broadcast(slot_weather), SLOT_KEYS, "left"))


def summarize_enriched(enriched: DataFrame) -> DataFrame:
    """Build the same summary as `build_hourly_summary` from the output of `enrich_trips`."""
    group_keys = (
        "pickup_hour",
        "weather_category",
        "temperature",
        "humidity",
        "wind_speed",
    )
    return _summarize(aggregate_trip_totals(enriched, *group_keys))


def _summarize(totals_with_weather: DataFrame) -> DataFrame:
    return totals_with_weather.groupBy("pickup_hour", "weather_category").agg(
        F.sum("nb_trips").alias("total_trips"),
        *(mean_from_totals(name).alias(f"avg_{name}") for name in TRIP_MEASURES),
        *(
            weighted_mean(name, "nb_trips").alias(f"avg_{name}")
            for name in ("temperature", "humidity", "wind_speed")
        ),
    )


def sort_summary(summary: DataFrame) -> DataFrame:
    """Sort a summary by hour and weather category, with unmatched trips last in each hour."""
    return summary.orderBy("pickup_hour", asc_nulls_last("weather_category"))


@dataclass(frozen=True)
class HighValueThresholds:
    """Thresholds for a high-value pickup zone. A zone must strictly exceed all three."""

    trips: int = 10
    spent: float = 300.0
    tip_percentage: float = 15.0

    def exceeded(self) -> Column:
        """Return the high-value predicate for `compute_zone_metrics` rows. Rows with a null metric never pass."""
        return (
            (col("total_trips") > self.trips)
            & (round_float_noise("total_spent") > self.spent)
            & (round_float_noise("avg_tip_percentage") > self.tip_percentage)
        )


DEFAULT_THRESHOLDS = HighValueThresholds()


def compute_zone_metrics(totals: DataFrame, *more_keys: str) -> DataFrame:
    """Compute volume, spending and tip metrics per pickup zone from `aggregate_trip_totals` at zone grain or finer."""
    return totals.groupBy("pu_location_id", *more_keys).agg(
        F.sum("nb_trips").alias("total_trips"),
        F.sum("sum_total_amount").alias("total_spent"),
        mean_from_totals("tip_percentage").alias("avg_tip_percentage"),
        mean_from_totals("trip_distance").alias("avg_trip_distance"),
        mean_from_totals("total_amount").alias("avg_ticket"),
    )


def find_high_value_zones(
    trips: DataFrame, thresholds: HighValueThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return metrics for the pickup zones that exceed the thresholds. Null zone IDs are grouped as one zone."""
    return compute_zone_metrics(aggregate_trip_totals(trips, "pu_location_id")).filter(
        thresholds.exceeded()
    )


def rank_by_spending(zones: DataFrame) -> DataFrame:
    """Rank zones by descending spending, rounded to the cent. Ties are broken by ascending zone ID."""
    return with_row_rank(
        zones, round_half_away("total_spent").desc(), asc_nulls_last("pu_location_id")
    )


def filter_trips_by_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep trips that start in one of `zones`, adding the zone's trip count and mean tip percentage."""
    zone_metrics = zones.selectExpr(
        "pu_location_id",
        "total_trips AS zone_trips",
        "avg_tip_percentage AS zone_avg_tip_percentage",
    )
    projected_trips = trips.select(
        "pu_location_id", PICKUP, "pickup_hour", "total_amount", "tip_percentage"
    )
    return join_lookup(
        projected_trips, zone_metrics, "pu_location_id", spread_by=PICKUP, how="inner"
    )
