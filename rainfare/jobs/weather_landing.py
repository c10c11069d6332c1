"""Ingest weather API responses into the landing zone as JSON."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from rainfare.frames import distinct_periods
from rainfare.functions.times import parse_stamp
from rainfare.jobs.weather_loads import load_snapshots
from rainfare.operators.observations import STANDARD_RULES, WeatherRules
from rainfare.operators.responses import (
    CYCLE_KEYS,
    PAYLOAD_SCHEMA,
    collection_date,
    extract_readings,
    responses_to_snapshots,
)
from rainfare.schemas import TEXT, build_schema
from rainfare.sources.table import Table
from rainfare.sources.weather_files import SnapshotBundles

_METADATA_SCHEMA = build_schema(_city=TEXT, _ingested_at=TEXT)


def land_responses(responses: DataFrame, landing: SnapshotBundles) -> None:
    """Land one snapshot, with ingestion metadata, for each new collection cycle that has a valid response."""
    snapshots = responses_to_snapshots(responses)
    if not landing.is_empty():
        landed = _with_cycle_columns(
            landing.read_lines(
                _METADATA_SCHEMA, distinct_periods(responses, collection_date())
            )
        )
        snapshots = snapshots.join(landed, CYCLE_KEYS, "left_anti")
    landing.append(snapshots.withColumn("day", collection_date()))


def land_and_load(
    responses: DataFrame,
    landing: SnapshotBundles,
    table: Table,
    rules: WeatherRules = STANDARD_RULES,
) -> None:
    """Land the responses, then load the days they cover into the observation table in metric units. Idempotent."""
    land_responses(responses, landing)
    days = distinct_periods(responses, collection_date())
    load_snapshots(landing.read_days(days, required=False), table, rules)


def read_landed_readings(landing: SnapshotBundles) -> DataFrame:
    """Return the cycle keys, day folder, `dt` and readings of every landed snapshot."""
    snapshots = landing.read_lines(build_schema(PAYLOAD_SCHEMA, _METADATA_SCHEMA))
    readings = extract_readings(struct(*PAYLOAD_SCHEMA.names))
    return (
        _with_cycle_columns(snapshots)
        .withColumns(readings)
        .select(*CYCLE_KEYS, "day_folder", "dt", *readings)
    )


def _with_cycle_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"city": col("_city"), "collected_at": parse_stamp(col("_ingested_at"))}
    )
