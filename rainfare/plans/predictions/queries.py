"""Queries that train and apply models on trip data."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rainfare.functions.times import timestamp_ntz_literal
from rainfare.functions.trips import DROPOFF, PICKUP
from rainfare.models import anomalies, demand, tariff, zone_clusters
from rainfare.models.trip_models import (
    DURATION_MODEL,
    GENEROUS_TIP_MODEL,
    TripModel,
    with_hourly_weather,
)
from rainfare.plans.common import (
    RAW_ZONE_COLUMNS,
    observations,
    read_raw_trips,
    valid_trips,
)
from rainfare.sources.scratch import create_scratch_folder

TRAINING_CUTOFF = datetime(2025, 11, 1)


def _fit_and_score_holdout(
    spark: SparkSession, tables_dir: str, model: TripModel, prediction_column: str
) -> DataFrame:
    """Fit the model on trips before `TRAINING_CUTOFF`, save it, and score the holdout set with the saved model."""
    trips_df = with_hourly_weather(
        valid_trips(spark, tables_dir), observations(spark, tables_dir)
    )
    is_training = col(PICKUP) < timestamp_ntz_literal(TRAINING_CUTOFF)
    model_dir = create_scratch_folder(spark, "model")
    model.fit(trips_df.filter(is_training), model_dir)
    return model.predict(
        trips_df.filter(~is_training), model_dir, prediction_column
    ).withColumnsRenamed(RAW_ZONE_COLUMNS)


def fare_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each month's metered tariff: base fare, distance rate and per-minute rate."""
    return tariff.monthly_tariffs(valid_trips(spark, tables_dir))


def trip_duration_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return predicted and actual durations in minutes for holdout trips, using a time-based split."""
    return _fit_and_score_holdout(
        spark, tables_dir, DURATION_MODEL, "predicted_minutes"
    ).selectExpr(
        PICKUP,
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "trip_duration_minutes AS actual_minutes",
        "predicted_minutes",
    )


def generous_tip_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability of a tip above 15% for card-paid holdout trips, using a time-based split."""
    model = GENEROUS_TIP_MODEL
    return _fit_and_score_holdout(spark, tables_dir, model, "probability").selectExpr(
        PICKUP,
        "pulocationid",
        "trip_distance",
        "fare_amount",
        f"{model.label} AS generous",
        "probability",
    )


def zone_demand_forecast(
    spark: SparkSession,
    tables_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2026, 1, 24),
) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for the week after the training period."""
    return demand.forecast_week(valid_trips(spark, tables_dir), first_day, last_day)


def zone_profile_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their daily demand profile."""
    return zone_clusters.cluster_zones(valid_trips(spark, tables_dir))


def trip_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each valid trip for meter faults or overcharging and report the main contributing signal."""
    scored_df = anomalies.score_trips(read_raw_trips(spark, tables_dir))
    trip_columns = [
        "source_month",
        "vendor_id",
        PICKUP,
        DROPOFF,
        "pu_location_id",
        "do_location_id",
        "rate_code_id",
    ]
    measure_columns = [
        "trip_distance",
        "trip_duration_minutes",
        "fare_amount",
        "tip_amount",
        "total_amount",
    ]
    score_columns = [f"{signal}_score" for signal in (*anomalies.SIGNALS, "anomaly")]
    return scored_df.select(
        *trip_columns,
        *measure_columns,
        "expected_fare",
        *score_columns,
        "main_signal",
        "is_anomaly",
    )
