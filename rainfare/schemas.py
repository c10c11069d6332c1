"""Schema definitions for the inputs and the warehouse's base tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TIMESTAMP = TimestampType()
TIMESTAMP_NTZ = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_TRIPS = build_schema(
    vendorid=INT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    ratecodeid=DOUBLE,
    store_and_fwd_flag=TEXT,
    pulocationid=INT,
    dolocationid=INT,
    payment_type=INT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    airport_fee=DOUBLE,
    cbd_congestion_fee=DOUBLE,
    source_month=TEXT,
)

FACT_TRIPS = build_schema(
    vendor_id=INT,
    tpep_pickup_datetime=TIMESTAMP_NTZ,
    tpep_dropoff_datetime=TIMESTAMP_NTZ,
    passenger_count=DOUBLE,
    trip_distance=DOUBLE,
    rate_code_id=DOUBLE,
    store_and_fwd_flag=TEXT,
    pu_location_id=INT,
    do_location_id=INT,
    payment_type=INT,
    fare_amount=DOUBLE,
    extra=DOUBLE,
    mta_tax=DOUBLE,
    tip_amount=DOUBLE,
    tolls_amount=DOUBLE,
    improvement_surcharge=DOUBLE,
    total_amount=DOUBLE,
    congestion_surcharge=DOUBLE,
    cbd_congestion_fee=DOUBLE,
    trip_duration_minutes=DOUBLE,
    distance_bucket=TEXT,
    payment_label=TEXT,
    tip_percentage=DOUBLE,
    pickup_hour=INT,
    pickup_day_of_week=INT,
    ingested_at=TIMESTAMP,
)

# Payload schema of a landed weather file.
SNAPSHOT_FILE = build_schema(
    coord=build_schema(lon=DOUBLE, lat=DOUBLE),
    weather=ArrayType(build_schema(id=BIGINT, main=TEXT, description=TEXT, icon=TEXT)),
    base=TEXT,
    main=build_schema(
        temp=DOUBLE,
        feels_like=DOUBLE,
        temp_min=DOUBLE,
        temp_max=DOUBLE,
        pressure=BIGINT,
        humidity=BIGINT,
        sea_level=BIGINT,
        grnd_level=BIGINT,
    ),
    visibility=BIGINT,
    wind=build_schema(speed=DOUBLE, deg=BIGINT),
    clouds=build_schema(all=BIGINT),
    dt=BIGINT,
    sys=build_schema(
        type=BIGINT, id=BIGINT, country=TEXT, sunrise=BIGINT, sunset=BIGINT
    ),
    timezone=BIGINT,
    id=BIGINT,
    name=TEXT,
    cod=BIGINT,
    _ingested_at=TEXT,
    _city=TEXT,
    ingested_at=TEXT,
)

# One row per weather file delivery: path, arrival time and payload.
SNAPSHOTS = build_schema(
    build_schema(object_path=TEXT, arrived_at=TIMESTAMP), SNAPSHOT_FILE
)

OBSERVATIONS = build_schema(
    recorded_at=TIMESTAMP,
    temperature=DOUBLE,
    feels_like=DOUBLE,
    humidity=INT,
    wind_speed=DOUBLE,
    wind_deg=INT,
    weather_main=TEXT,
    weather_description=TEXT,
    weather_category=TEXT,
    pickup_hour=INT,
    day_of_week=INT,
    ingested_at=TIMESTAMP,
)

DIM_WEATHER = build_schema(build_schema(weather_id=BIGINT), OBSERVATIONS)

# Lineage columns for an observation. Null for rows imported from a legacy warehouse.
OBSERVATION_ORIGIN = build_schema(
    object_path=TEXT, city=TEXT, utc_offset_seconds=BIGINT
)

WEATHER_RESPONSES = build_schema(
    collected_at=TIMESTAMP,
    city=TEXT,
    units=TEXT,
    attempt=INT,
    http_status=INT,
    body=TEXT,
)

LANDED_FILES = build_schema(object_path=TEXT, size_bytes=BIGINT, landed_at=TIMESTAMP)

# Maximum length, in characters, of each text column in a database copy of the base tables.
TRIP_TEXT_LIMITS = {"store_and_fwd_flag": 1, "distance_bucket": 10, "payment_label": 50}
WEATHER_TEXT_LIMITS = {
    "weather_main": 50,
    "weather_description": 100,
    "weather_category": 20,
}
