"""Load and maintain the observation table.

Each row records its source file, so incremental loads can always detect new files. Every load assigns consecutive
ids in arrival order, starting above all previously assigned ids.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, max_by, struct, substring

from rainfare.frames import distinct_periods, source_months, get_time_bounds
from rainfare.functions.times import utc_month
from rainfare.functions.weather import poll_hour
from rainfare.operators import weather_audits
from rainfare.operators.conform import conform_to_schema
from rainfare.operators.observations import (
    DAILY_RULES,
    HOURLY_RULES,
    STANDARD_RULES,
    WeatherRules,
    filter_by_poll_time,
    to_observations,
)
from rainfare.operators.ranking import assign_sequential_ids
from rainfare.schemas import DIM_WEATHER, OBSERVATION_ORIGIN, OBSERVATIONS, build_schema
from rainfare.sources.scratch import broadcast_if_small, materialize
from rainfare.sources.table import CommitMarkers, Table

LAST_ID_KEY = "last_weather_id"

_CONTENT_COLUMNS = OBSERVATIONS.names + OBSERVATION_ORIGIN.names
_ARRIVAL_ORDER = ["arrived_at", "object_path"]


def last_id(table: Table) -> int:
    """Return the highest id assigned so far (the high-water mark), or 0 if there is none."""
    return table.version().marks.get(LAST_ID_KEY, 0)


def with_poll_columns(df: DataFrame) -> DataFrame:
    """Add `poll_hour` and `source_month` from the source file path. The month falls back to that of `recorded_at`."""
    hour_col = poll_hour("object_path")
    file_month = concat(substring(hour_col, 1, 4), lit("-"), substring(hour_col, 5, 2))
    source_month = coalesce(file_month, utc_month("recorded_at"), lit("undated"))
    return df.withColumns({"poll_hour": hour_col, "source_month": source_month})


def _commit_observations(
    df: DataFrame,
    table: Table,
    max_id: int,
    drop_partitions: Collection[str] = (),
    drop_all: bool = False,
    marks: CommitMarkers | None = None,
) -> None:
    """Commit rows that already have ids, recording the high-water mark so later loads don't have to scan for it."""
    draft = table.draft(with_poll_columns(df))
    table.commit(
        draft, drop_partitions, drop_all, {**(marks or {}), LAST_ID_KEY: max_id}
    )


def restore_observations(source_df: DataFrame, table: Table) -> None:
    """Overwrite the table with `source_df` (e.g. rows from another warehouse), preserving its ids."""
    df = conform_to_schema(
        source_df,
        build_schema(DIM_WEATHER, OBSERVATION_ORIGIN),
        dict.fromkeys(OBSERVATION_ORIGIN.names),
    )
    draft = table.draft(with_poll_columns(df))
    max_restored_id = table.read_draft(draft).agg(F.max("weather_id")).first()[0]
    max_ids = [
        max_id
        for max_id in (max_restored_id, draft.base.marks.get(LAST_ID_KEY))
        if max_id is not None
    ]
    table.commit(draft, drop_all=True, marks={LAST_ID_KEY: max(max_ids, default=0)})


def append_observations(
    observations: DataFrame,
    table: Table,
    marks: CommitMarkers | None = None,
    corrections: DataFrame | None = None,
) -> None:
    """Append observations and, in the same commit, apply `corrections` to existing rows by `object_path`."""
    max_id, affected_months = last_id(table), []
    df, count = assign_sequential_ids(
        observations.select(*_CONTENT_COLUMNS, "arrived_at"),
        "weather_id",
        max_id + 1,
        _ARRIVAL_ORDER,
    )
    if corrections is not None:
        affected_months = source_months(
            read_matching_poll_hours(corrections, table).join(
                corrections, "object_path", "left_semi"
            )
        )
    if affected_months:
        updates = corrections.select(
            "object_path", struct(*_CONTENT_COLUMNS).alias("winner")
        )
        df = _apply_corrections(
            table.read(affected_months), updates, "object_path"
        ).unionByName(df.drop("arrived_at"))
    _commit_observations(df, table, max_id + count, affected_months, marks=marks)


def _apply_corrections(
    target_df: DataFrame, updates: DataFrame, join_key: str
) -> DataFrame:
    """Update rows that match on `join_key` with the values in the `winner` struct, preserving their ids."""
    values = coalesce("winner", struct(*_CONTENT_COLUMNS)).alias("winner")
    return (
        target_df.join(updates, join_key, "left")
        .select("weather_id", values)
        .select("weather_id", "winner.*")
    )


def replace_observations(observations: DataFrame, table: Table) -> None:
    """Overwrite the table with new observations in a single commit, restarting ids at 1."""
    df, count = assign_sequential_ids(observations, "weather_id", 1, _ARRIVAL_ORDER)
    _commit_observations(df, table, count, drop_all=True)


def read_matching_poll_hours(df: DataFrame, table: Table) -> DataFrame:
    """Read the table rows whose source files share a poll hour with a file in `df`.

    Month partitions are pruned and the filter is pushed down to Parquet, so a late file adds only one hour to the scan.
    """
    hour_col = poll_hour("object_path")
    stored_months = table.partitions()
    month_by_hour = {
        hour: f"{hour[:4]}-{hour[4:6]}"
        for hour in distinct_periods(df.filter(hour_col.isNotNull()), hour_col)
    }
    hours = [hour for hour, month in month_by_hour.items() if month in stored_months]
    return table.read(set(month_by_hour.values())).filter(col("poll_hour").isin(hours))


def filter_unloaded_rows(df: DataFrame, table: Table) -> DataFrame:
    """Return the rows whose `object_path` is not yet in the table."""
    if not table.partitions():
        return df
    loaded_paths = read_matching_poll_hours(df, table).select("object_path").distinct()
    return df.join(broadcast_if_small(loaded_paths), "object_path", "left_anti").select(
        df.columns
    )


def load_snapshots(
    snapshots: DataFrame,
    table: Table,
    rules: WeatherRules = STANDARD_RULES,
    load_time: datetime | None = None,
) -> None:
    """Incrementally load observations from new files. A rerun appends only what arrived since the previous run."""
    append_observations(
        to_observations(filter_unloaded_rows(snapshots, table), rules, load_time), table
    )


def load_days(
    snapshots: DataFrame,
    table: Table,
    start: date | None = None,
    end: date | None = None,
) -> None:
    """Run the daily load for an inclusive range of days (all by default) using `DAILY_RULES`."""
    load_snapshots(filter_by_poll_time(snapshots, start, end), table, DAILY_RULES)


def load_hours(
    snapshots: DataFrame,
    table: Table,
    start: datetime | None = None,
    end: datetime | None = None,
    load_time: datetime | None = None,
) -> None:
    """Run the hourly load for an inclusive range of UTC hours (all by default) using `HOURLY_RULES`."""
    load_snapshots(
        filter_by_poll_time(snapshots, start, end), table, HOURLY_RULES, load_time
    )


def upsert_observations(observations: DataFrame, table: Table) -> None:
    """Upsert observations on `recorded_at` in a single commit.

    The input is deduplicated by timestamp, keeping the greatest `object_path`. Matching rows are updated and keep
    their ids; unmatched observations are inserted. Only month partitions with matching rows are rewritten.
    """
    updates = materialize(
        observations.filter("recorded_at IS NOT NULL")
        .groupBy("recorded_at")
        .agg(max_by(struct(*_CONTENT_COLUMNS), "object_path").alias("winner"))
    )
    in_range_df = table.read().filter(
        col("recorded_at").between(*get_time_bounds(updates, "recorded_at"))
    )
    existing_keys = in_range_df.select("recorded_at", "source_month").distinct()
    matched_keys = materialize(existing_keys.join(updates, "recorded_at", "left_semi"))
    affected_months = source_months(matched_keys)

    max_id = last_id(table)
    unmatched_df = updates.join(matched_keys, "recorded_at", "left_anti").select(
        "winner.*"
    )
    inserts, count = assign_sequential_ids(
        unmatched_df, "weather_id", max_id + 1, ["recorded_at"]
    )
    merged_df = _apply_corrections(
        table.read(affected_months), updates, "recorded_at"
    ).unionByName(inserts)
    _commit_observations(
        merged_df, table, max_id + count, drop_partitions=affected_months
    )


def compact_observations(source_df: DataFrame, table: Table) -> DataFrame:
    """Overwrite the table with deduplicated `source_df` (which may be its own rows); return the duplicate groups."""
    deduplicated_df = materialize(weather_audits.deduplicate_observations(source_df))
    restore_observations(deduplicated_df, table)
    return deduplicated_df


def repair_observations(source_df: DataFrame, table: Table) -> DataFrame:
    """Overwrite the table with `source_df` (which may be its own rows) under the standard rules; return the diff."""
    restore_observations(weather_audits.repaired(source_df), table)
    return weather_audits.diff_repaired_observations(source_df)
