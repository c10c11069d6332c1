"""Build a complete hourly temperature series per city by imputing missing hours."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    greatest,
    lead,
    least,
    lit,
    month,
    pmod,
    row_number,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from rainfare.frames import with_pushdown_barrier
from rainfare.functions.times import SECONDS_PER_HOUR
from rainfare.operators.observations import STANDARD_RULES, snapshot_time
from rainfare.operators.totals import mean_from_totals, sums_and_counts
from rainfare.sources.scratch import materialize

MAX_GAP_HOURS = 6


def fill_temperature_gaps(
    snapshots: DataFrame,
    start_date: date,
    end_date: date,
    max_gap_hours: int = MAX_GAP_HOURS,
) -> DataFrame:
    """Return `temperature` and its `origin` per observed `city_id` and UTC `hour_start` in an inclusive date range.

    An `observed` hour uses the city's hourly mean. Gaps of at most `max_gap_hours` are linearly `interpolated`.
    Other hours fall back to the `typical` mean across all cities for that calendar month and hour of day, or are
    marked `missing`. Snapshots outside the range also contribute, and redelivered files are deduplicated.

    Each observed hour is exploded into rows up to the city's next observation. This avoids a calendar join, and
    window functions run over hourly means only.
    """
    start_hour, end_date_hour = (
        (day - date(1970, 1, 1)).days * 24 for day in (start_date, end_date)
    )
    totals = materialize(_hourly_totals(snapshots))
    seasonal_means = totals.groupBy(_month_hour_key().alias("season_hour")).agg(
        mean_from_totals("temperature").alias("typical")
    )

    city_window = Window.partitionBy("city_id").orderBy("seen")
    hourly_means = totals.selectExpr(
        "city_id", "hour AS seen", "sum_temperature / count_temperature AS mean"
    )
    intervals = hourly_means.withColumns(
        {
            "start": greatest(
                when(row_number().over(city_window) > 1, col("seen")), lit(start_hour)
            ),
            "next_seen": lead("seen").over(city_window),
            "next_mean": lead("mean").over(city_window),
        }
    ).withColumn("end", least(col("next_seen") - 1, lit(end_date_hour + 23)))
    hours = intervals.filter("start <= end").withColumn(
        "hour", explode(sequence("start", "end"))
    )

    elapsed_hours = col("hour") - col("seen")
    interval_hours = col("next_seen") - col("seen")
    interpolated = (
        col("mean") + (col("next_mean") - col("mean")) * elapsed_hours / interval_hours
    )
    estimates = {
        "observed": when(elapsed_hours == 0, col("mean")),
        "interpolated": when(
            (elapsed_hours > 0) & (interval_hours <= max_gap_hours + 1), interpolated
        ),
        "typical": col("typical"),
    }
    origins = (
        when(estimate.isNotNull(), origin) for origin, estimate in estimates.items()
    )
    return hours.join(
        broadcast(seasonal_means), _month_hour_key() == col("season_hour"), "left"
    ).select(
        "city_id",
        timestamp_seconds(col("hour") * SECONDS_PER_HOUR).alias("hour_start"),
        coalesce(*estimates.values()).alias("temperature"),
        coalesce(*origins, lit("missing")).alias("origin"),
    )


def _hourly_totals(snapshots: DataFrame) -> DataFrame:
    """Sum and count deduplicated temperature readings per city and `hour` since the Unix epoch."""
    hour = floor(unix_seconds(snapshot_time(STANDARD_RULES)) / SECONDS_PER_HOUR)
    readings = snapshots.select("object_path", "id", "main.temp", hour).toDF(
        "file", "city_id", "temperature", "hour"
    )
    deduplicated = (
        with_pushdown_barrier(readings, "hour")
        .dropna(subset=["city_id", "temperature", "hour"])
        .distinct()
    )
    return deduplicated.groupBy("city_id", "hour").agg(
        *sums_and_counts(["temperature"])
    )


def _month_hour_key() -> Column:
    """Return an integer key for each of the 288 combinations of calendar month and hour of day."""
    return month(date_from_unix_date(floor(col("hour") / 24).cast("int"))) * 24 + pmod(
        "hour", lit(24)
    )
