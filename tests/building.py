"""Builders for small test inputs. All cities, paths, payloads and malformed values are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainfare import schemas
from rainfare.operators.cleaning import clean_trips
from rainfare.operators.observations import to_observations

MONDAY_MORNING = "2025-01-06 08:00:00"


def parse_naive_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def parse_utc_datetime(text: str) -> datetime:
    return parse_naive_datetime(text).replace(tzinfo=UTC)


def make_trip(
    at: str | datetime = MONDAY_MORNING, seconds: float = 930, route=(1, 2), **overrides
) -> dict:
    """Build a valid raw trip whose source month is its pickup month, then apply `overrides`."""
    pickup = parse_naive_datetime(at) if isinstance(at, str) else at
    return {
        **{
            field.name: 0.0
            for field in schemas.RAW_TRIPS
            if field.dataType == schemas.DOUBLE
        },
        "vendorid": 1,
        "tpep_pickup_datetime": pickup,
        "tpep_dropoff_datetime": pickup + timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": route[0],
        "dolocationid": route[1],
        "payment_type": 1,
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        "source_month": f"{pickup:%Y-%m}",
        **overrides,
    }


def make_snapshot(
    at: str | datetime = MONDAY_MORNING,
    condition="Clear",
    temp=10.0,
    city="Alder",
    wind=2.0,
    **overrides,
) -> dict:
    """Build a valid weather snapshot polled at the given UTC time, then apply `overrides`."""
    polled_at = (
        parse_utc_datetime(at) if isinstance(at, str) else at.replace(tzinfo=UTC)
    )
    return {
        "object_path": f"{(city or 'nowhere').strip()}/{polled_at:%Y/%m/%d/weather_%Y%m%d_%H%M%S}.json",
        "arrived_at": polled_at + timedelta(seconds=5),
        "weather": [
            {
                "id": 1,
                "main": condition,
                "description": f"some {condition}",
                "icon": "w1",
            }
        ],
        "main": {"temp": temp, "feels_like": 8.5, "humidity": 60},
        "wind": {"speed": wind, "deg": 140},
        "dt": int(polled_at.timestamp()) - 400,
        "timezone": -18_000,
        "id": city and sum(city.strip().lower().encode()) or None,
        "_ingested_at": polled_at.isoformat(),
        "_city": city,
        **overrides,
    }


def body(temp=10.5, condition="Rain", **overrides) -> str:
    """Build a valid JSON response body for the weather API, with optional field overrides."""
    fields = {
        "weather": [{"main": condition}],
        "main": {"temp": temp, "humidity": 70},
        "wind": {"speed": 3},
    }
    return json.dumps({**fields, "dt": 1_762_000_000, **overrides})


def response(
    at: str = MONDAY_MORNING,
    text: str | None = body(),
    attempt=1,
    status=200,
    **overrides,
) -> dict:
    """Build one row of the collector's response log."""
    poll_fields = {
        "collected_at": parse_utc_datetime(at),
        "city": "Alder",
        "units": "metric",
    }
    return {
        **poll_fields,
        "attempt": attempt,
        "http_status": status,
        "body": text,
        **overrides,
    }


def make_stored_observation(
    weather_id: int, at: str | None = MONDAY_MORNING, **overrides
) -> dict:
    """Build one row of the legacy warehouse's observation table."""
    recorded_at = at and parse_utc_datetime(at)
    return {
        "weather_id": weather_id,
        "recorded_at": recorded_at,
        "temperature": -1.0,
        "weather_main": "Clear",
        "weather_category": "Clear",
        "pickup_hour": at and recorded_at.hour,
        "day_of_week": at and recorded_at.isoweekday() % 7 + 1,
        "ingested_at": recorded_at,
        **overrides,
    }


def make_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_raw_trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.RAW_TRIPS)


def make_cleaned_trips_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return clean_trips(make_raw_trips_df(spark, rows))


def make_snapshots_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.SNAPSHOTS)


def observations(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return to_observations(make_snapshots_df(spark, rows))


def responses(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, rows, schemas.WEATHER_RESPONSES)


def add_parquet_file(table_dir: Path, rows: list[dict], schema: StructType) -> None:
    """Add one Parquet file to a table's directory."""
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), table_dir / f"{uuid4().hex}.parquet")


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order, as scalars for a single column and tuples otherwise. Timezone-aware timestamps are in UTC."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    column_values = [column.to_pylist() for column in table.columns]
    return (
        column_values[0]
        if len(column_values) == 1
        else list(zip(*column_values, strict=True))
    )
