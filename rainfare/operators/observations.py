"""Flatten nested weather snapshots into observations."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, unix_seconds

from rainfare.frames import with_pushdown_barrier
from rainfare.functions.times import (
    day_of_week,
    epoch_seconds,
    hour_of_day,
    load_time_column,
    to_local_ntz,
    parse_epoch,
    parse_stamp,
)
from rainfare.functions.weather import poll_hour, primary_condition, weather_category
from rainfare.schemas import SNAPSHOTS


@dataclass(frozen=True)
class WeatherRules:
    """Transformation options that differ between writers of the observation table."""

    # If `_ingested_at` is missing or unparseable, fall back to `ingested_at` and then the API's `dt`.
    time_fallback: bool = True
    require_temperature: bool = False
    float32_measures: bool = False
    exact_case_conditions: bool = False
    fallback_category: str = "Other"
    # Day-of-week index for Sunday. Trips use 1, so any other value joins them to the wrong weekday.
    sunday: int = 1
    # Whether `ingested_at` is the load time; otherwise it is copied from `recorded_at`.
    stamp_load_time: bool = False


STANDARD_RULES = WeatherRules()
DAILY_RULES = WeatherRules(sunday=0)
HOURLY_RULES = WeatherRules(
    time_fallback=False,
    require_temperature=True,
    float32_measures=True,
    exact_case_conditions=True,
    fallback_category="Clear",
    stamp_load_time=True,
)
RULE_SETS = {"standard": STANDARD_RULES, "daily": DAILY_RULES, "hourly": HOURLY_RULES}


@cache
def snapshot_time(rules: WeatherRules) -> Column:
    """Return the snapshot timestamp, or null if none can be parsed under `rules`."""
    collected_at = parse_stamp(col("_ingested_at"))
    if not rules.time_fallback:
        return collected_at
    return coalesce(
        collected_at, parse_stamp(col("ingested_at")), parse_epoch(col("dt"))
    )


@cache
def snapshot_category(rules: WeatherRules) -> Column:
    """Return the weather category of a snapshot's primary condition."""
    condition = primary_condition(col("weather"))["main"]
    return weather_category(
        condition, rules.exact_case_conditions, rules.fallback_category
    )


def slot_columns(seconds: Column, sunday_index: int = 1) -> dict[str, Column]:
    """Derive the hour and weekday keys that join observations to trips from Unix epoch seconds."""
    return {
        "pickup_hour": hour_of_day(seconds),
        "day_of_week": day_of_week(seconds, sunday_index),
    }


@cache
def wall_clock_slot(column: str) -> dict[str, Column]:
    """Return the `slot_columns` for a wall-clock timestamp column."""
    return slot_columns(epoch_seconds(col(column)))


@cache
def _flat_columns(rules: WeatherRules) -> tuple[Column, ...]:
    def cast_measure(path: str) -> Column:
        return (
            col(path)
            .cast("float" if rules.float32_measures else "double")
            .cast("double")
        )

    condition = primary_condition(col("weather"))
    columns = {
        "recorded_at": snapshot_time(rules),
        "temperature": cast_measure("main.temp"),
        "feels_like": cast_measure("main.feels_like"),
        "humidity": col("main.humidity").try_cast("int"),
        "wind_speed": cast_measure("wind.speed"),
        "wind_deg": col("wind.deg").try_cast("int"),
        "weather_main": condition["main"],
        "weather_description": condition["description"],
        "weather_category": snapshot_category(rules),
        "city": col("_city"),
        "utc_offset_seconds": col("timezone"),
    }
    return tuple(column.alias(name) for name, column in columns.items())


@cache
def _utc_slot(rules: WeatherRules) -> dict[str, Column]:
    return slot_columns(unix_seconds("recorded_at"), rules.sunday)


def to_observations(
    snapshots: DataFrame,
    rules: WeatherRules = STANDARD_RULES,
    load_time: datetime | None = None,
) -> DataFrame:
    """Flatten each snapshot in a batch or stream into an observation, keeping `object_path` and `arrived_at`.

    Missing fields and columns become null. Rows are not deduplicated.
    """
    missing_fields = [
        field for field in SNAPSHOTS if field.name not in snapshots.columns
    ]
    if missing_fields:
        snapshots = snapshots.withColumns(
            {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        )
    if rules.require_temperature:
        snapshots = snapshots.filter("main.temp IS NOT NULL")
    flat = with_pushdown_barrier(
        snapshots.select(*_flat_columns(rules), "object_path", "arrived_at"),
        "recorded_at",
    )
    ingested_at = (
        load_time_column(load_time) if rules.stamp_load_time else col("recorded_at")
    )
    return flat.withColumns({**_utc_slot(rules), "ingested_at": ingested_at})


def to_local_time(observations: DataFrame) -> DataFrame:
    """Add `local_time`, the wall-clock time that trips use, and recompute the slot columns from it.

    Observations without a timestamp or UTC offset are dropped.
    """
    localized = observations.withColumn(
        "local_time", to_local_ntz("recorded_at", "utc_offset_seconds")
    )
    return (
        with_pushdown_barrier(localized, "local_time")
        .filter("local_time IS NOT NULL")
        .withColumns(wall_clock_slot("local_time"))
    )


def filter_by_poll_time(
    snapshots: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Keep snapshots whose poll time, taken from the file name, is between `start` and `end` inclusive.

    Each bound is a `datetime` for a UTC hour, a `date` for a whole day, or None for unbounded.
    """
    polled_hour = poll_hour("object_path")
    if start is not None:
        snapshots = snapshots.filter(polled_hour >= f"{start:%Y%m%d_%H}")
    if end is not None:
        end_hour = end.hour if isinstance(end, datetime) else 23
        snapshots = snapshots.filter(polled_hour <= f"{end:%Y%m%d}_{end_hour:02d}")
    return snapshots
