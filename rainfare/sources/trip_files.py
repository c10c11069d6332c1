"""Sources of monthly trip files, and the landing zone that stores them unmodified."""

import logging
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    url_decode,
)
from pyspark.sql.types import StructType

from rainfare.concurrency import attempt_all
from rainfare.frames import create_local_df
from rainfare.schemas import TEXT, build_schema
from rainfare.sources.inputs import stream_options
from rainfare.sources.partitioned import write_partitioned
from rainfare.sources.storage import Location

log = logging.getLogger(__name__)

PUBLISHED_NAME = "tripdata_{month}.parquet"
LANDED_PATH = "trips/{year}/{month}/tripdata_{year}-{month}.parquet"
MONTH_FOLDER = "trips/{year}/{month}"

_COMPLETION_MARKER = "_LANDED"
_REPLACED_PREFIX = "_replaced-"
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def month_range(start_month: str, end_month: str) -> list[str]:
    """Return the `YYYY-MM` months in an inclusive range, or an empty list if the range is reversed."""
    start, end = (
        datetime.strptime(month, "%Y-%m") for month in (start_month, end_month)
    )
    month_indices = range(start.year * 12 + start.month - 1, end.year * 12 + end.month)
    return [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indices]


@dataclass(frozen=True)
class MonthPattern:
    """A relative path template with `{year}` (YYYY) and `{month}` (MM) placeholders."""

    text: str

    def __post_init__(self):
        if "{year}" not in self.text or "{month}" not in self.text:
            raise ValueError(
                f"the pattern {self.text!r} must hold both {{year}} and {{month}}"
            )

    def path(self, month: str) -> str:
        return self.text.format(year=month[:4], month=month[5:])

    @property
    def glob(self) -> str:
        return self.text.format(year="[0-9]" * 4, month="[0-9]" * 2)

    def month_of(self, path_col: Column | str) -> Column:
        """Extract `YYYY-MM` from a column of file URIs at or under a path matching this template."""
        decoded = url_decode(replace(path_col, lit("+"), lit("%2B")))
        return concat_ws(
            "-",
            *(
                regexp_extract(decoded, self._finder(part), 1)
                for part in ("year", "month")
            ),
        )

    def parse(self, location: Location) -> str:
        """Parse `YYYY-MM` from a location matched by `glob`."""
        return "-".join(
            re.match(self._finder(part), location.uri)[1] for part in ("year", "month")
        )

    def _finder(self, part: str) -> str:
        """Build a regex whose first group captures `part`, either the year or the month."""
        part_regexes = {"year": r"\d{4}", "month": r"\d{2}"}
        escaped_template = (
            re.escape(self.text.strip("/")).replace(r"\{", "{").replace(r"\}", "}")
        )
        return f".*/{escaped_template.format(**part_regexes | {part: f'({part_regexes[part]})'})}(?:/|$)"


_RECEIPTS_PATTERN = MonthPattern("receipts/{year}/{month}")


class Publisher(Protocol):
    """A source of monthly trip files."""

    def download(
        self, months: Sequence[str], staging_dir: Location
    ) -> dict[str, Location]:
        """Copy months unmodified to Parquet directories under `staging_dir` and return the successful ones by month."""


class FilePublisher:
    """A source with one Parquet file or directory per month. Each month is copied in a separate Spark job."""

    def __init__(self, location: Location, name_pattern: str = PUBLISHED_NAME):
        self.location = location
        self.name_pattern = name_pattern

    def download(
        self, months: Sequence[str], staging_dir: Location
    ) -> dict[str, Location]:
        def read_month(month: str) -> DataFrame:
            return self.location.spark.read.parquet(
                (self.location / self.name_pattern.format(month=month)).uri
            )

        return _copy_months_individually(months, read_month, staging_dir)


class ArchivePublisher:
    """A source backed by a single table containing all months, identified by `source_month`.

    Copies all requested months in one scan. On failure, retries each month separately so the valid ones still succeed.
    """

    def __init__(self, archive_df: DataFrame):
        self.archive = archive_df

    def serves(self, month: str) -> bool:
        """Return whether the archive has any rows for `month`."""
        return not self._rows_of([month]).select("source_month").isEmpty()

    def download(
        self, months: Sequence[str], staging_dir: Location
    ) -> dict[str, Location]:
        target = staging_dir / "months"
        requested_df = self._rows_of(months).withColumn("period", col("source_month"))
        try:
            write_partitioned(requested_df, target, "period")
        except (PySparkException, Py4JJavaError) as error:
            log.warning("copying the months one by one, after: %s", error)
            return _copy_months_individually(
                list(filter(self.serves, months)),
                lambda month: self._rows_of([month]),
                staging_dir,
            )
        return {
            name.removeprefix("period="): target / name
            for name in target.names("period=*")
        }

    def _rows_of(self, months: Sequence[str]) -> DataFrame:
        return self.archive.filter(col("source_month").isin(list(months)))


def _copy_months_individually(
    months: Sequence[str], read_month: Callable[[str], DataFrame], staging_dir: Location
) -> dict[str, Location]:
    errors = attempt_all(
        staging_dir.spark,
        lambda month: read_month(month).write.parquet((staging_dir / month).uri),
        months,
    )
    for month, error in errors.items():
        log.error("could not download %s: %s", month, error)
    return {month: staging_dir / month for month in months if month not in errors}


class TripLanding:
    """The trip landing zone. Each month is a single file from an external tool or a directory from this library.

    A directory is complete once the receipt referenced by its completion marker exists. Receipts are stored in a
    separate directory so a stream can detect them. When a month is replaced, its previous version is kept alongside
    under a hidden name and is read until the new version is complete.
    """

    def __init__(self, location: Location, path_pattern: str = LANDED_PATH):
        self.spark = location.spark
        self.location = location
        self.pattern = MonthPattern(path_pattern)

    def is_landed(self, month: str) -> bool:
        """Return whether a complete version of the month exists at its landing path."""
        return self._is_complete(self.location / self.pattern.path(month))

    def is_readable(self, month: str) -> bool:
        """Return whether any version of the month is complete, including one that is being replaced."""
        return self._current_issue(month) is not None

    def accept_all(self, staged_dirs: Mapping[str, Location]) -> set[str]:
        """Move staged downloads to their landing paths and return the months that succeeded."""
        errors = attempt_all(
            self.spark,
            lambda month: self._accept(month, staged_dirs[month]),
            staged_dirs,
        )
        for month, error in errors.items():
            log.error("could not land %s: %s", month, error)
        return staged_dirs.keys() - errors.keys()

    def _accept(self, month: str, staged_dir: Location) -> None:
        path = self.location / self.pattern.path(month)
        if path.exists():
            path.move_to(path.parent.unique_child(_REPLACED_PREFIX) / path.name)
        staged_dir.move_to(path)
        receipt = (self.location / _RECEIPTS_PATTERN.path(month)).unique_child("issue-")
        (path / _COMPLETION_MARKER).create_text(
            f"{_RECEIPTS_PATTERN.path(month)}/{receipt.name}"
        )
        receipt.create_text(self.pattern.path(month))

    def read_month(self, month: str) -> DataFrame:
        """Read a landed month with its inferred schema and add a `source_month` column."""
        version_path = self._current_issue(month)
        if version_path is None:
            raise FileNotFoundError(
                f"{month} has not been landed at {self.location / self.pattern.path(month)}"
            )
        return self.spark.read.parquet(version_path.uri).withColumn(
            "source_month", lit(month)
        )

    def stream_arrivals(self, max_files_per_batch: int = 100_000) -> DataFrame:
        """Stream the `source_month` of each arriving file and receipt, without reading file contents.

        Files that an external tool overwrites in place are not detected again.
        """
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
        reader = reader.options(
            recursiveFileLookup=True, **stream_options(max_files_per_batch)
        )
        files_df, receipts_df = (
            reader.load((self.location / pattern.glob).uri).select(
                pattern.month_of(col("_metadata.file_path"))
            )
            for pattern in (self.pattern, _RECEIPTS_PATTERN)
        )
        return files_df.union(receipts_df).toDF("source_month")

    def read_columns(self, months: Sequence[str], schema: StructType) -> DataFrame:
        """Read the columns in `schema` from all landed `months` in one scan, adding the source path as `file`."""
        paths = [
            version_path.uri
            for version_path in map(self._current_issue, months)
            if version_path
        ]
        if not paths:
            return create_local_df(self.spark, [], build_schema(schema, file=TEXT))
        return (
            self.spark.read.schema(schema)
            .parquet(*paths)
            .withColumn("file", col("_metadata.file_path"))
        )

    def _current_issue(self, month: str) -> Location | None:
        path = self.location / self.pattern.path(month)
        if self._is_complete(path):
            return path
        return next(
            filter(
                self._is_complete,
                path.parent.matching(f"{_REPLACED_PREFIX}*/{path.name}")[::-1],
            ),
            None,
        )

    def _is_complete(self, version_path: Location) -> bool:
        marker = version_path / _COMPLETION_MARKER
        return (
            version_path.is_file()
            or marker.exists()
            and (self.location / marker.read_text()).exists()
        )


class MonthFolders:
    """A read-only, externally managed landing zone with one directory per month.

    The Parquet files in each directory may have any names and schemas.
    """

    def __init__(self, location: Location, folder_pattern: str = MONTH_FOLDER):
        self.spark = location.spark
        self.location = location
        self.pattern = MonthPattern(folder_pattern)

    def list_files(
        self, months: Sequence[str] | None = None
    ) -> dict[str, list[Location]]:
        """List the data files of each non-empty month. Raise `FileNotFoundError` if a requested month has none."""
        folders = {
            self.pattern.parse(folder): folder
            for folder in self.location.matching(self.pattern.glob)
        }
        selected_months = folders if months is None else folders.keys() & months
        files_by_month = {
            month: files
            for month in sorted(selected_months)
            if (files := folders[month].data_files())
        }
        if missing_months := [
            month for month in months or () if month not in files_by_month
        ]:
            raise FileNotFoundError(
                f"no files for {', '.join(missing_months)} in {self.location / self.pattern.text}"
            )
        return files_by_month

    def read_files(
        self, files_by_month: Mapping[str, Sequence[Location]]
    ) -> list[DataFrame]:
        """Read the files into one DataFrame per month and inferred schema, adding a `source_month` column."""
        files = [
            (month, file) for month in files_by_month for file in files_by_month[month]
        ]
        with ThreadPoolExecutor() as pool:
            parquet_schemas = pool.map(
                Location.parquet_columns, (file for _, file in files)
            )
        grouped_paths = defaultdict(list)
        spark_schemas = {}
        for (month, file), parquet_schema in zip(files, parquet_schemas, strict=True):
            grouped_paths[month, parquet_schema].append(file.as_glob())
            if parquet_schema not in spark_schemas:
                spark_schemas[parquet_schema] = self.spark.read.parquet(
                    file.as_glob()
                ).schema
        return [
            self.spark.read.schema(spark_schemas[parquet_schema])
            .parquet(*paths)
            .withColumn("source_month", lit(month))
            for (month, parquet_schema), paths in grouped_paths.items()
        ]
