"""Surge alerts for zones where demand far exceeds the baseline for the hour, weekday and weather.

Every trip is counted, but each month's baseline is trained only on the stored counts of earlier months. Pickups in
later months therefore never change an alert, and the first month produces no alerts.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, sqrt
from pyspark.sql.streaming import StreamingQuery

from rainfare.frames import source_months
from rainfare.functions.times import month_label
from rainfare.functions.trips import PICKUP
from rainfare.models.demand import ONE_OFF_DEVIATIONS, DemandBaseline
from rainfare.operators.cleaning import clean_trips
from rainfare.operators.demand import sum_zone_windows, aggregate_zone_windows
from rainfare.sources.table import CommitMarkers, Table
from rainfare.sources.trip_files import month_range
from rainfare.streaming.sinks import StreamRun, merge_into, write_exactly_once

# Prefix of the commit markers that record which monthly source files the counts table has ingested.
_SOURCE_MONTH_MARKER_PREFIX = "file_of:"


@dataclass(frozen=True)
class SurgeRule:
    """Thresholds that a zone's hourly pickup count must meet to be flagged as a surge.

    `min_score` filters out random noise in low-volume zones. `min_ratio` filters out small but statistically
    significant increases in high-volume zones. The baseline is trained on the preceding `learning_months` months.
    """

    min_trips: int = 4
    min_ratio: float = 2.0
    min_score: float = 3.5
    learning_months: int = 6
    one_off_deviations: float = ONE_OFF_DEVIATIONS


DEFAULT_RULE = SurgeRule()


def surges(
    zone_hours_df: DataFrame, baseline: DemandBaseline, rule: SurgeRule = DEFAULT_RULE
) -> DataFrame:
    """Detect surges in `nb_trips` per `pu_location_id` and `hour_start`.

    `surge_score` is the Poisson deviance residual, which can be interpreted like a z-score.
    """
    ratio = col("nb_trips") / col("expected_trips")
    deviance = 2 * (col("nb_trips") * (log(ratio) - 1) + col("expected_trips"))
    return (
        baseline.with_expected_trips(
            zone_hours_df.filter(col("nb_trips") >= rule.min_trips)
        )
        .select(
            "hour_start",
            "pu_location_id",
            "weather_category",
            "nb_trips",
            "expected_trips",
        )
        .withColumns({"surge_ratio": ratio, "surge_score": sqrt(F.abs(deviance))})
        .filter(
            (col("surge_ratio") >= rule.min_ratio)
            & (col("surge_score") >= rule.min_score)
        )
    )


def refresh_alerts(
    counts_table: Table,
    ingested_months: Collection[str],
    observations: DataFrame,
    alerts_table: Table,
    rule: SurgeRule = DEFAULT_RULE,
    markers: CommitMarkers | None = None,
) -> None:
    """Recompute alerts for months whose hourly counts changed, and for months whose baselines depend on them.

    Only `ingested_months` are used for training. A month without its own source file has just a few out-of-period
    pickups, which would understate demand.
    """
    changed_months, source_versions = alerts_table.changes_in(counts_table)
    training_months = {
        month: [
            candidate
            for candidate in ingested_months
            if 1 < len(month_range(candidate, month)) <= rule.learning_months + 1
        ]
        for month in counts_table.partitions()
    }
    stale_months = {
        month: history
        for month, history in training_months.items()
        if history and not changed_months.isdisjoint([month, *history])
    }
    zone_hours_df = counts_table.read(
        set(stale_months).union(*stale_months.values())
    ).withColumnRenamed("window_start", "hour_start")
    zone_hours_df = zone_hours_df.filter("pu_location_id IS NOT NULL")
    baseline = DemandBaseline.learn(
        zone_hours_df, observations, stale_months, rule.one_off_deviations
    )
    surges_df = surges(
        zone_hours_df.filter(col("month").isin(list(stale_months))), baseline, rule
    )
    surges_df = surges_df.withColumn("month", month_label(col("hour_start")))
    alerts_table.replace_partitions(
        surges_df, changed_months | stale_months.keys(), markers, source_versions
    )


def watch_for_surges(
    raw: DataFrame,
    observations: DataFrame,
    counts_table: Table,
    alerts_table: Table,
    run: StreamRun,
    rule: SurgeRule = DEFAULT_RULE,
) -> StreamingQuery:
    """Incrementally update hourly pickups and surge alerts per zone. Both tables are partitioned by `month`.

    An alert is written by the micro-batch in which its hour reaches the thresholds, and late-arriving trips update it.
    """

    def write_counts(batch_df: DataFrame, markers: CommitMarkers) -> None:
        month_markers = {
            _SOURCE_MONTH_MARKER_PREFIX + month: 1 for month in source_months(batch_df)
        }
        merge_into(
            counts_table,
            aggregate_zone_windows(batch_df, 60, 60),
            sum_zone_windows,
            {**markers, **month_markers},
        )

    def write_alerts(_: DataFrame, markers: CommitMarkers) -> None:
        ingested_months = [
            key.removeprefix(_SOURCE_MONTH_MARKER_PREFIX)
            for key in counts_table.version().marks
            if key.startswith(_SOURCE_MONTH_MARKER_PREFIX)
        ]
        refresh_alerts(
            counts_table, ingested_months, observations, alerts_table, rule, markers
        )

    pickups_df = clean_trips(raw).select(
        PICKUP, "pu_location_id", "fare_amount", "source_month"
    )
    return write_exactly_once(
        pickups_df, run, {counts_table: write_counts, alerts_table: write_alerts}
    )
