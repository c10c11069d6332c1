"""Sessionize each city's rain and storm observations into wet spells, split by gaps of two hours or more."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    floor,
    unix_micros,
    unix_seconds,
)

from rainfare.frames import distinct_periods, get_time_bounds
from rainfare.functions.times import MICROS_PER_SECOND, SECONDS_PER_HOUR, utc_month
from rainfare.functions.weather import WET_CATEGORIES

_GAP_SECONDS = 2 * SECONDS_PER_HOUR
_GAP_MICROS = _GAP_SECONDS * MICROS_PER_SECOND


def wet_spells(observations: DataFrame) -> DataFrame:
    """Return each city's wet spells with their start `month`.

    Observations in the same two-hour bucket always share a spell, so buckets are pre-aggregated. This leaves
    at most twelve rows to sort per city and day, regardless of polling frequency.
    """
    wet_observations = observations.filter(
        col("weather_category").isin(*WET_CATEGORIES)
    ).dropna(subset=["city", "recorded_at"])
    point_intervals = wet_observations.selectExpr(
        "city",
        "recorded_at AS spell_start",
        "recorded_at AS spell_end",
        "1L AS nb_observations",
        "wind_speed AS max_wind_speed",
        "weather_category = 'Stormy' AS stormy",
    )
    return join_spells(
        _aggregate_spells(
            point_intervals, floor(unix_seconds("spell_start") / _GAP_SECONDS)
        )
    )


def join_spells(spells: DataFrame) -> DataFrame:
    """Merge spells in the same city that overlap or are less than two hours apart."""
    city_window = Window.partitionBy("city").orderBy("spell_start", "spell_end")
    max_previous_end = F.max(unix_micros("spell_end")).over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spells.withColumn(
        "after_gap", unix_micros("spell_start") - max_previous_end >= _GAP_MICROS
    )
    with_spell_ids = with_gap_flags.withColumn(
        "spell", count_if("after_gap").over(city_window)
    )
    return _aggregate_spells(with_spell_ids, col("spell")).withColumn(
        "month", utc_month("spell_start")
    )


def find_mergeable_months(stored_spells: DataFrame, new_spells: DataFrame) -> list[str]:
    """Return the months of stored spells that are close enough in time that they could merge with a new spell."""
    min_start, max_end = get_time_bounds(new_spells, "spell_start", "spell_end")
    gap = expr(f"INTERVAL '{_GAP_SECONDS}' SECOND")
    candidates = stored_spells.filter(
        (col("spell_end") > min_start - gap) & (col("spell_start") < max_end + gap)
    )
    return distinct_periods(candidates, "month")


def _aggregate_spells(spells: DataFrame, group_key: Column) -> DataFrame:
    return (
        spells.groupBy("city", group_key.alias("group"))
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("nb_observations").alias("nb_observations"),
            F.max("max_wind_speed").alias("max_wind_speed"),
            bool_or("stormy").alias("stormy"),
        )
        .drop("group")
    )
