"""Demand and revenue aggregations by zone and time.

All window functions run on pre-aggregated counts rather than trips, so partition sizes are bounded by the calendar.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    sequence,
    trunc,
    unix_date,
)

from rainfare.functions.times import (
    SECONDS_PER_DAY,
    epoch_seconds,
    floor_to,
    format_month,
    month_label,
    month_number,
    parse_month,
    from_epoch_seconds,
)
from rainfare.functions.trips import DROPOFF, PICKUP
from rainfare.operators.marts import (
    DEFAULT_THRESHOLDS,
    HighValueThresholds,
    compute_zone_metrics,
)
from rainfare.operators.routes import filter_known_routes
from rainfare.operators.stats import fill_missing_counts
from rainfare.operators.totals import aggregate_trip_totals

WEEKDAYS = (
    "sunday",
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
)


def revenue_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of trip counts, revenue and distinct zones by month, payment type and distance bucket.

    `rolled_up` is the grouping ID: bits 4, 2 and 1 mark the rolled-up dimensions. Trips are pre-aggregated
    by zone so that the cube expands totals rather than individual trips.
    """
    dimensions = ["pickup_month", "payment_label", "distance_bucket"]
    zone_totals = aggregate_trip_totals(
        trips, month_number(PICKUP).alias("month"), *dimensions[1:], "pu_location_id"
    )
    cube = zone_totals.withColumn("pickup_month", format_month(col("month"))).cube(
        dimensions
    )
    totals = cube.agg(
        grouping_id().cast("int").alias("rolled_up"),
        F.sum("nb_trips").alias("nb_trips"),
        F.sum("sum_total_amount").alias("total_spent"),
        F.sum("sum_tip_amount").alias("total_tips"),
        count_distinct("pu_location_id").alias("nb_zones"),
    )
    return totals.select(
        "rolled_up", *dimensions, "nb_trips", "total_spent", "total_tips", "nb_zones"
    )


def pivot_zone_demand_by_weekday(trips: DataFrame) -> DataFrame:
    """Pivot each pickup zone's trip counts into 24 hourly rows with one column per weekday."""
    weekday = col("pickup_day_of_week")
    counts = trips.groupBy("pu_location_id", "pickup_hour").agg(
        *(
            count_if(weekday == day_number).alias(name)
            for day_number, name in enumerate(WEEKDAYS, start=1)
        )
    )
    return fill_missing_counts(counts, ["pu_location_id"], "pickup_hour", range(24))


def aggregate_zone_windows(
    trips: DataFrame, length_minutes: int, slide_minutes: int, *more_keys: str
) -> DataFrame:
    """Aggregate pickups and fares by zone and `more_keys` over sliding wall-clock windows.

    Trips are pre-aggregated per slide interval, and only those totals are exploded into the overlapping windows.
    `month` is the month of the window start.
    """
    if length_minutes % slide_minutes:
        raise ValueError("a window must last a whole number of slides")
    slide = slide_minutes * 60
    length = length_minutes * 60
    slide_start = floor_to(epoch_seconds(col(PICKUP)), slide).alias("slide")
    slide_totals = trips.groupBy(slide_start, "pu_location_id", *more_keys).agg(
        count("*").alias("nb_trips"), F.sum("fare_amount").alias("fare_sum")
    )
    exploded = slide_totals.selectExpr(
        "*", f"explode(sequence(slide - {length - slide}, slide, {slide})) AS start"
    )
    return sum_zone_windows(
        exploded.withColumn("window_start", from_epoch_seconds(col("start"))),
        *more_keys,
    )


def sum_zone_windows(partials: DataFrame, *more_keys: str) -> DataFrame:
    """Merge partial `aggregate_zone_windows` results by window, zone and `more_keys`."""
    return (
        partials.groupBy("window_start", "pu_location_id", *more_keys)
        .agg(F.sum("nb_trips").alias("nb_trips"), F.sum("fare_sum").alias("fare_sum"))
        .withColumn("month", month_label(col("window_start")))
    )


def compute_zone_rolling_demand(trips: DataFrame) -> DataFrame:
    """Compute daily trip counts per zone with rolling 7-day, week-over-week and month-to-date metrics."""
    pickup_date = col(PICKUP).cast("date").alias("pickup_date")
    daily_counts = trips.groupBy("pu_location_id", pickup_date).agg(
        count("*").alias("nb_trips")
    )
    zone_window = Window.partitionBy("pu_location_id").orderBy(unix_date("pickup_date"))
    zone_month_window = Window.partitionBy(
        "pu_location_id", trunc("pickup_date", "month")
    ).orderBy("pickup_date")
    prior_week_trips = F.sum("nb_trips").over(zone_window.rangeBetween(-7, -7))
    return daily_counts.withColumns(
        {
            "trips_7d": F.sum("nb_trips").over(zone_window.rangeBetween(-6, 0)),
            "trips_week_before": coalesce(prior_week_trips, lit(0)),
            "week_ratio": col("nb_trips") / prior_week_trips,
            "trips_month_to_date": F.sum("nb_trips").over(zone_month_window),
        }
    )


def detect_high_value_zone_changes(
    trips: DataFrame,
    months: list[str],
    thresholds: HighValueThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the zones that entered, stayed in or left the high-value list in each of `months`."""
    totals = aggregate_trip_totals(
        trips.filter("pu_location_id IS NOT NULL"), "pu_location_id", "source_month"
    )
    flagged_zones = (
        compute_zone_metrics(totals, "source_month")
        .withColumns(
            {name: F.round(name, 6) for name in ("total_spent", "avg_tip_percentage")}
        )
        .withColumns(
            {"month": parse_month("source_month"), "listed": thresholds.exceeded()}
        )
    )
    zone_window = Window.partitionBy("pu_location_id").orderBy("month")
    next_month_window = zone_window.rangeBetween(1, 1)
    high_value_zones = flagged_zones.withColumns(
        {
            "stays": coalesce(F.max("listed").over(next_month_window), lit(False)),
            "next_trips": coalesce(
                F.max("total_trips").over(next_month_window), lit(0)
            ),
        }
    ).filter("listed")
    # Gaps and islands: month minus row number is constant within a run of consecutive months.
    runs = high_value_zones.withColumn(
        "run", col("month") - row_number().over(zone_window)
    )
    streak = row_number().over(
        Window.partitionBy("pu_location_id", "run").orderBy("month")
    )
    status_rows_expr = """
        stack(2, month, if(streak = 1, 'entered', 'stayed'), streak, total_trips,
                 month + 1, if(stays, NULL, 'left'), 0, next_trips)
        AS (month, status, streak_months, nb_trips)
    """
    return (
        runs.withColumn("streak", streak)
        .selectExpr("pu_location_id", status_rows_expr)
        .withColumn("source_month", format_month(col("month")))
        .filter(isnotnull("status") & col("source_month").isin(months))
        .select("source_month", "pu_location_id", "status", "streak_months", "nb_trips")
    )


def trips_in_progress(trips: DataFrame) -> DataFrame:
    """Compute peak concurrent trips and total seconds driven per date.

    Uses a sweep line: trips are split at midnight into +1 and -1 events, which are summed per second.
    The running sum is partitioned by date, so each partition has at most 86,401 rows.
    """
    intervals = trips.select(
        epoch_seconds(col(PICKUP)).alias("start"),
        epoch_seconds(col(DROPOFF)).alias("end"),
    )
    first_day = floor_to(col("start"), SECONDS_PER_DAY)
    last_day = floor_to(col("end") - 1, SECONDS_PER_DAY)
    trip_days = intervals.withColumn(
        "midnight", explode(sequence(first_day, last_day, lit(SECONDS_PER_DAY)))
    )
    events = trip_days.selectExpr(
        "midnight",
        f"stack(2, greatest(start, midnight), 1, least(end, midnight + {SECONDS_PER_DAY}), -1) AS (at, step)",
    )
    per_second = events.groupBy("midnight", "at").agg(F.sum("step").alias("step"))
    running_window = (
        Window.partitionBy("midnight")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    daily_stats = (
        per_second.withColumn("under_way", F.sum("step").over(running_window))
        .groupBy("midnight")
        .agg(
            F.max("under_way").alias("peak_trips"),
            expr(f"max_by(at, under_way * {SECONDS_PER_DAY + 1} - at) AS peak_at"),
            expr("sum(step * (midnight - at)) AS busy_seconds"),
        )
    )
    return daily_stats.select(
        from_epoch_seconds(col("midnight")).cast("date").alias("service_date"),
        "peak_trips",
        from_epoch_seconds(col("peak_at")).alias("peak_at"),
        "busy_seconds",
    )


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """Compute arrivals, departures and net flow per zone and hour of day, with a running net since midnight."""
    endpoints = filter_known_routes(trips).selectExpr(
        f"""stack(2, pu_location_id, pickup_hour, false, do_location_id, hour({DROPOFF}), true)
            AS (location_id, hour_of_day, arrives)"""
    )
    running_window = Window.partitionBy("location_id").orderBy("hour_of_day")
    return (
        endpoints.groupBy("location_id", "hour_of_day")
        .agg(
            expr("count_if(NOT arrives) AS departures"),
            expr("count_if(arrives) AS arrivals"),
        )
        .withColumn("net_flow", col("arrivals") - col("departures"))
        .withColumn("running_net", F.sum("net_flow").over(running_window))
    )
