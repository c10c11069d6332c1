"""Data quality audits and repairs of weather observations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
    lag,
    min_by,
    unix_seconds,
    when,
)

from rainfare.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    floor_to,
    from_epoch_seconds,
)
from rainfare.functions.weather import poll_second, weather_category
from rainfare.operators.observations import (
    DAILY_RULES,
    HOURLY_RULES,
    slot_columns,
    snapshot_category,
    snapshot_time,
)
from rainfare.operators.ranking import with_row_rank

# Inclusive bounds for valid sensor readings, in degrees Celsius, percent, m/s and degrees respectively.
PLAUSIBLE_RANGES = {
    "temperature": (-90, 60),
    "humidity": (0, 100),
    "wind_speed": (0, 115),
    "wind_deg": (0, 360),
}

_OLD_VALUE_COLUMNS = {
    "weather_category": "old_category",
    "pickup_hour": "old_hour",
    "day_of_week": "old_day_of_week",
}


def get_latest_observations(observations: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently loaded observations, ranked by descending `weather_id`."""
    output_cols = [
        "weather_id",
        "recorded_at",
        "temperature",
        "weather_category",
        "pickup_hour",
    ]
    newest_first = desc("weather_id")
    return with_row_rank(
        observations.orderBy(newest_first).limit(limit), newest_first
    ).select("row_rank", *output_cols)


def deduplicate_observations(observations: DataFrame) -> DataFrame:
    """Keep the first-loaded row of each duplicate group, adding the group's row count and highest id.

    Duplicates match on every column except `weather_id` and `ingested_at`, with nulls treated as equal.
    """
    dedup_keys = [
        name
        for name in observations.columns
        if name not in ("weather_id", "ingested_at")
    ]
    return observations.groupBy(dedup_keys).agg(
        F.min("weather_id").alias("weather_id"),
        min_by("ingested_at", "weather_id").alias("ingested_at"),
        count("*").alias("copies"),
        F.max("weather_id").alias("last_weather_id"),
    )


def _standard_labels() -> dict[str, Column]:
    slot = slot_columns(unix_seconds("recorded_at"))
    return {"weather_category": weather_category(col("weather_main")), **slot}


def repaired(observations: DataFrame) -> DataFrame:
    """Recompute each row's category, hour and weekday using the standard rules."""
    return observations.withColumns(_standard_labels())


def diff_repaired_observations(observations: DataFrame) -> DataFrame:
    """Return the rows that `repaired` changes, with their new and old values."""
    comparison = repaired(
        observations.withColumns(
            {old: col(new) for new, old in _OLD_VALUE_COLUMNS.items()}
        )
    )
    has_changed = " OR ".join(
        f"{new} IS DISTINCT FROM {old}" for new, old in _OLD_VALUE_COLUMNS.items()
    )
    return comparison.filter(has_changed).select(
        "weather_id", *_OLD_VALUE_COLUMNS, *_OLD_VALUE_COLUMNS.values()
    )


def compare_weather_rules(snapshots: DataFrame) -> DataFrame:
    """Count snapshots by category under the daily and hourly rules, including fallback and missing timestamp counts."""
    hourly_category = when(isnull("main.temp"), "Dropped").otherwise(
        snapshot_category(HOURLY_RULES)
    )
    classified = snapshots.select(
        snapshot_category(DAILY_RULES).alias("daily_category"),
        hourly_category.alias("hourly_category"),
        snapshot_time(DAILY_RULES).alias("daily_time"),
        snapshot_time(HOURLY_RULES).alias("hourly_time"),
    )
    return classified.groupBy("daily_category", "hourly_category").agg(
        count("*").alias("nb_snapshots"),
        expr("count(daily_time) - count(hourly_time) AS nb_time_fallback"),
        expr("count(*) - count(daily_time) AS nb_untimed"),
    )


def summarize_late_arrivals(snapshots: DataFrame) -> DataFrame:
    """Compute the file count, late-arriving file counts and maximum delay per UTC poll date.

    A late file arrives after its poll hour or day has ended, so a job reading only the current period misses it.
    """
    files = snapshots.select("object_path", "arrived_at").distinct()
    file_times = files.select(
        poll_second("object_path").alias("polled"),
        unix_seconds("arrived_at").alias("arrived"),
    )
    polled = col("polled")
    arrived = col("arrived")
    return file_times.groupBy(
        from_epoch_seconds(polled).cast("date").alias("poll_date")
    ).agg(
        count("*").alias("nb_files"),
        count_if(floor_to(arrived, SECONDS_PER_HOUR) > polled).alias(
            "after_their_hour"
        ),
        count_if(floor_to(arrived, SECONDS_PER_DAY) > polled).alias("after_their_day"),
        F.max(arrived - polled).alias("max_delay_seconds"),
    )


def check_value_ranges(observations: DataFrame) -> DataFrame:
    """Count readings that are null or outside `PLAUSIBLE_RANGES` per city and measure, with raw and in-range means."""
    in_range = coalesce(
        *(
            when(col("measure") == name, col("value").between(*bounds))
            for name, bounds in PLAUSIBLE_RANGES.items()
        )
    )
    return (
        observations.unpivot("city", list(PLAUSIBLE_RANGES), "measure", "value")
        .groupBy("city", "measure")
        .agg(
            count("*").alias("nb_observations"),
            count_if(isnull("value")).alias("missing"),
            count_if(~in_range).alias("implausible"),
            avg("value").alias("mean_as_loaded"),
            avg(when(in_range, col("value"))).alias("mean_of_plausible"),
        )
    )


def find_coverage_gaps(observations: DataFrame) -> DataFrame:
    """Find each city's runs of missing UTC hours between two observed hours.

    The window runs over distinct hours, so each city's partition size is bounded by the time range.
    """
    hour = floor_to(unix_seconds("recorded_at"), SECONDS_PER_HOUR)
    covered_hours = observations.select("city", hour.alias("hour")).dropna().distinct()
    gap_start = (
        lag("hour").over(Window.partitionBy("city").orderBy("hour")) + SECONDS_PER_HOUR
    )
    return (
        covered_hours.withColumn("start", gap_start)
        .filter("start < hour")
        .selectExpr(
            "city",
            "timestamp_seconds(start) AS gap_start",
            "timestamp_seconds(hour) AS gap_end",
            f"(hour - start) DIV {SECONDS_PER_HOUR} AS missing_hours",
        )
    )
