"""Readers for input tables, each stored as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from rainfare import schemas

INPUT_SCHEMAS = {
    "taxi_trips": schemas.RAW_TRIPS,
    "reissued_trips": schemas.RAW_TRIPS,
    "landed_files": schemas.LANDED_FILES,
    "weather_snapshots": schemas.SNAPSHOTS,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "stored_weather": schemas.DIM_WEATHER,
}


def read_input(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from the files are null."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{tables_dir}/{table_name}.parquet"
    )


def read_input_with_inferred_schema(
    spark: SparkSession, tables_dir: str, table_name: str
) -> DataFrame:
    """Read an input table with the schema inferred from its files."""
    return spark.read.parquet(f"{tables_dir}/{table_name}.parquet")


def stream_input(
    spark: SparkSession,
    tables_dir: str,
    table_name: str,
    max_files_per_batch: int = 10_000,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    # The file stream source rejects a path to a single file but accepts a glob that matches one.
    pattern = f"{tables_dir}/{{{table_name}.parquet}}"
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    return reader.options(**stream_options(max_files_per_batch)).parquet(pattern)


def stream_options(max_files_per_batch: int) -> dict[str, object]:
    """Return file stream options. Spark's default `maxFileAge` would skip files a week older than the newest."""
    return {"maxFilesPerTrigger": max_files_per_batch, "maxFileAge": "36500d"}
