"""Readers and writers for landed weather JSON in two storage layouts.

`SnapshotFiles` is the collector layout: one pretty-printed object per file. `SnapshotBundles` is the Spark
layout: JSON Lines in daily directories, which keeps the file count low regardless of how many cities are polled.
"""

import json
import re
from collections.abc import Iterator, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    left,
    lit,
    replace,
    struct,
    substring_index,
    to_json,
    transform,
    url_decode,
)
from pyspark.sql.types import ArrayType, StructType

from rainfare.frames import create_local_df
from rainfare.functions.payloads import decimal_number
from rainfare.functions.times import parse_stamp
from rainfare.functions.weather import celsius, cycle_path, metres_per_second
from rainfare.schemas import TIMESTAMP, SNAPSHOT_FILE, SNAPSHOTS, TEXT, build_schema
from rainfare.sources.inputs import stream_options
from rainfare.sources.storage import Location, TemporaryFolder
from rainfare.tasks import map_batches

_DAY_FOLDER_GLOB = "[0-9][0-9][0-9][0-9]/[0-9][0-9]/[0-9][0-9]"
_OBJECT_PATH_PATTERN = r"(?!\.\.?/)[^/]+/\d{4}/\d{2}/\d{2}/[^/]+\.json"

# The API sometimes returns these measures as strings, or returns a decimal for an integer field.
_LENIENT_MEASURES = {
    "main": ("temp", "feels_like", "humidity"),
    "wind": ("speed", "deg"),
}
_METRIC_CONVERTERS = dict.fromkeys(
    ("temp", "feels_like", "temp_min", "temp_max"), celsius
) | {"speed": metres_per_second}


def _to_lenient_schema(schema: StructType) -> StructType:
    """Retype lenient measures and `weather` elements as strings, so a malformed value does not affect other fields."""
    columns = {field.name: field.dataType for field in schema} | {
        "weather": ArrayType(TEXT)
    }
    for parent, names in _LENIENT_MEASURES.items():
        columns[parent] = build_schema(
            **{f.name: TEXT if f.name in names else f.dataType for f in columns[parent]}
        )
    return build_schema(**columns)


def _normalize_types_and_units(
    df: DataFrame, primary_only: bool, units: Column | None = None
) -> DataFrame:
    """Cast rows read with a lenient schema to their declared types, and convert from `units` to metric if given."""
    condition_schema = SNAPSHOT_FILE["weather"].dataType.elementType
    conditions = F.slice("weather", 1, 1) if primary_only else col("weather")
    columns = {
        "weather": transform(conditions, lambda text: from_json(text, condition_schema))
    }
    for parent, lenient_fields in _LENIENT_MEASURES.items():
        columns[parent] = col(parent)
        for field in SNAPSHOT_FILE[parent].dataType:
            value = raw_value = col(parent)[field.name]
            if field.name in lenient_fields:
                value = decimal_number(value).try_cast(field.dataType)
            if field.name in _METRIC_CONVERTERS and units is not None:
                value = _METRIC_CONVERTERS[field.name](value, units)
            if value is not raw_value:
                columns[parent] = columns[parent].withField(field.name, value)
    return df.withColumns(columns)


_FILE_READ_SCHEMA = _to_lenient_schema(SNAPSHOT_FILE)
_LINE_READ_SCHEMA = build_schema(_to_lenient_schema(SNAPSHOTS), _units=TEXT)


def _build_days_glob(days: Sequence[date]) -> str:
    return "{" + ",".join(f"{day:%Y/%m/%d}" for day in days) + "}"


class SnapshotFiles:
    """One snapshot per file, at `COLLECTOR/YYYY/MM/DD/weather_YYYYMMDD_HHMMSS.json` by UTC poll time."""

    def __init__(self, location: Location):
        self.spark = location.spark
        self.location = location

    def read_days(self, days: Sequence[date], required: bool = True) -> DataFrame:
        """Read all collectors' snapshots for the given days. If `required`, raise when none are found."""
        return self._read(days, "weather_*.json", required)

    def read_hour(self, day: date, hour: int, required: bool = True) -> DataFrame:
        """Read one hour of snapshots, selected by file name. If `required`, raise when none are found."""
        if not 0 <= hour <= 23:
            raise ValueError(f"the hour must be from 0 to 23, not {hour}")
        return self._read([day], f"weather_{day:%Y%m%d}_{hour:02d}*.json", required)

    def stream(self, max_files_per_batch: int = 100_000) -> DataFrame:
        """Stream all files, including late arrivals in old directories or with old modification times.

        Only the primary weather condition is parsed, since streaming jobs do not use the others.
        """
        reader = self.spark.readStream.schema(_FILE_READ_SCHEMA).options(
            multiLine=True,
            pathGlobFilter="weather_*.json",
            **stream_options(max_files_per_batch),
        )
        return self._with_origin(
            reader.json((self.location / "*" / _DAY_FOLDER_GLOB).uri), primary_only=True
        )

    def write(self, snapshots: DataFrame) -> None:
        """Write archived snapshots back to individual files, one per distinct `object_path`.

        Spark's writers cannot set file names, so the tasks write the files directly.
        """
        content = to_json(struct(*SNAPSHOT_FILE.names)).alias("content")
        files_df = snapshots.select("object_path", content).distinct()
        output_dir = self.location.for_tasks()

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for file in (row for batch in batches for row in batch.to_pylist()):
                if not re.fullmatch(_OBJECT_PATH_PATTERN, file["object_path"]):
                    raise ValueError(f"not a snapshot path: {file['object_path']!r}")
                with output_dir.create(file["object_path"]) as output:
                    output.write(
                        json.dumps(json.loads(file["content"]), indent=2).encode()
                    )
            return iter(())

        map_batches(files_df, write_files, files_df.schema).write.format("noop").mode(
            "append"
        ).save()

    def _read(self, days: Sequence[date], file_glob: str, required: bool) -> DataFrame:
        # Globbing directories and filtering with pathGlobFilter needs one listing per directory, not per file.
        folder_glob = f"*/{_build_days_glob(days)}"
        if days and self.location.last_name(folder_glob):
            reader = self.spark.read.schema(_FILE_READ_SCHEMA).options(
                multiLine=True, pathGlobFilter=file_glob
            )
            snapshots = self._with_origin(
                reader.json((self.location / folder_glob).uri)
            )
        else:
            snapshots = create_local_df(self.spark, [], SNAPSHOTS)
        if required and snapshots.isEmpty():
            raise FileNotFoundError(
                f"no snapshots match {self.location / folder_glob / file_glob}"
            )
        return snapshots

    @staticmethod
    def _with_origin(df: DataFrame, primary_only: bool = False) -> DataFrame:
        encoded_path = substring_index("_metadata.file_path", "/", -5)
        return _normalize_types_and_units(df, primary_only).select(
            url_decode(replace(encoded_path, lit("+"), lit("%2B"))).alias(
                "object_path"
            ),
            col("_metadata.file_modification_time").alias("arrived_at"),
            *SNAPSHOT_FILE.names,
        )


class SnapshotBundles:
    """One snapshot per line, in files under `YYYY/MM/DD/<bundle>/`.

    A line may specify its `_units`. Measures are converted to metric on read, or null if the unit system is unknown.
    """

    def __init__(self, location: Location):
        self.spark = location.spark
        self.location = location

    def is_empty(self) -> bool:
        return self.location.last_name("[0-9]*") is None

    def append(self, df: DataFrame) -> None:
        """Append the `json` column as text, partitioned by `day`. Files become visible only once fully written."""
        staging = TemporaryFolder(self.location, "_bundle-")
        bundle = staging.name.removeprefix("_")
        output_dir = staging / "days"
        df.select("json", "day").hint("rebalance", "day").write.partitionBy("day").text(
            output_dir.uri
        )
        for name in output_dir.names("day=*"):
            (output_dir / name).move_to(
                self.location / name.removeprefix("day=").replace("-", "/") / bundle
            )
        staging.remove()

    def replay(self, snapshots: DataFrame) -> None:
        """Replay archived snapshots into `stream`, preserving duplicates and each record's `object_path`."""
        timestamp_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
        snapshots.write.json(
            self.location.unique_child("replay-").uri, timestampFormat=timestamp_format
        )

    def read_lines(
        self, schema: StructType, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Read the JSON lines for `days` (all by default) with `schema`, adding `day_folder` and `landed_at`."""
        folder_glob = "[0-9]*" if days is None else _build_days_glob(days)
        if days == [] or not self.location.last_name(folder_glob):
            return create_local_df(
                self.spark,
                [],
                build_schema(schema, day_folder=TEXT, landed_at=TIMESTAMP),
            )
        df = self.spark.read.json(
            (self.location / folder_glob).uri, schema, recursiveFileLookup=True
        )
        return self._with_folder(df)

    def read_days(self, days: Sequence[date], required: bool = True) -> DataFrame:
        """Read the snapshots for the given days. If `required`, raise when none are found."""
        snapshots = self._with_origin(self.read_lines(_LINE_READ_SCHEMA, days))
        if required and snapshots.isEmpty():
            raise FileNotFoundError(
                f"no snapshots match {self.location / _build_days_glob(days)}"
            )
        return snapshots

    def stream(self, max_files_per_batch: int = 10_000) -> DataFrame:
        """Stream all snapshots, including late arrivals in old directories, parsing only the primary condition."""
        reader = self.spark.readStream.schema(_LINE_READ_SCHEMA).options(
            recursiveFileLookup=True, **stream_options(max_files_per_batch)
        )
        return self._with_origin(
            self._with_folder(reader.json(self.location.uri)), primary_only=True
        )

    @staticmethod
    def _with_folder(df: DataFrame) -> DataFrame:
        day_folder = left(
            substring_index("_metadata.file_path", "/", -5), lit(len("YYYY/MM/DD"))
        )
        return df.select(
            "*",
            day_folder.alias("day_folder"),
            col("_metadata.file_modification_time").alias("landed_at"),
        )

    @staticmethod
    def _with_origin(df: DataFrame, primary_only: bool = False) -> DataFrame:
        """Normalize records and fill in lineage columns. `object_path` defaults to the city's collector path."""
        lineage_columns = {
            "object_path": coalesce(
                "object_path", cycle_path("_city", parse_stamp(col("_ingested_at")))
            ),
            "arrived_at": coalesce("arrived_at", "landed_at"),
        }
        normalized_df = _normalize_types_and_units(
            df, primary_only, units=coalesce("_units", lit("metric"))
        )
        return normalized_df.withColumns(lineage_columns).select(SNAPSHOTS.names)
