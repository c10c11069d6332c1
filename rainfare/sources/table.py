"""Versioned Parquet tables with atomic commits.

Spark's overwrite modes delete before they publish, so an interrupted write can lose data and readers
can see partial results. Here each write goes to a new `load=<id>` directory, and a small manifest in
`_versions` then lists the directories that make up the table. Nothing is overwritten or deleted:
existing DataFrames keep reading their snapshot, and incomplete writes never appear in a manifest.

A table supports a single writer at a time. A write fails if another one was committed while it ran.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rainfare.frames import create_local_df
from rainfare.schemas import TEXT, build_schema
from rainfare.sources.partitioned import write_partitioned
from rainfare.sources.storage import Location, make_filename_timestamp

# Counters committed atomically with the data, such as a stream's last batch ID or the last assigned ID.
CommitMarkers = Mapping[str, int]


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table. Version 0 represents a table that has never been written."""

    number: int = 0
    committed_at: str = ""
    schema: StructType | None = None
    folders: Sequence[str] = ()
    marks: CommitMarkers = field(default_factory=dict)
    # Source table versions that this snapshot was built from. Unlike `marks`, later versions don't inherit them.
    sources: CommitMarkers = field(default_factory=dict)


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write on top of version `base`, not yet visible to readers."""

    base: TableVersion
    schema: StructType
    folders: Sequence[str]


def _version_file(version_number: int) -> str:
    return f"{version_number:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class Table:
    """A versioned table with an optional declared schema and an optional string partition column."""

    def __init__(
        self,
        location: Location,
        schema: StructType | None = None,
        partition_by: str | None = None,
    ):
        self.spark = location.spark
        self.location = location
        self.name = location.name
        self.schema = schema
        self.partition_by = partition_by
        self._versions = location / "_versions"

    def version(self, number: int | None = None) -> TableVersion:
        """Return the committed version with the given number, or the latest by default."""
        manifest_name = self._versions.last_name(
            "[0-9]*.json" if number is None else _version_file(number)
        )
        if manifest_name is None:
            return TableVersion(schema=self.schema)
        manifest = json.loads((self._versions / manifest_name).read_text())
        return TableVersion(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def partitions(self) -> set[str]:
        """Return the partition values that contain data."""
        return {_parse_partition_value(folder) for folder in self.version().folders}

    def changes_in(self, source: Table) -> tuple[set[str], CommitMarkers]:
        """Return the partitions of `source` that changed since this table was built from it, and the new `sources`."""
        latest = source.version()
        last_processed = source.version(self.version().sources.get(source.name, 0))
        changed = {
            _parse_partition_value(folder)
            for folder in set(latest.folders) ^ set(last_processed.folders)
        }
        return changed if last_processed.number else changed | self.partitions(), {
            source.name: latest.number
        }

    def read(
        self,
        partitions: Collection[str] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read the latest or the given version, optionally pruned to `partitions`."""
        version = version or self.version()
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.location}")
        selected_folders = [
            f
            for f in version.folders
            if partitions is None or _parse_partition_value(f) in partitions
        ]
        return self._scan(selected_folders, version.schema)

    def append(self, df: DataFrame, marks: CommitMarkers | None = None) -> None:
        """Append `df`, creating the table if it does not exist."""
        self.commit(self.draft(df), marks=marks)

    def replace(
        self,
        df: DataFrame,
        marks: CommitMarkers | None = None,
        sources: CommitMarkers | None = None,
    ) -> None:
        """Overwrite the table with `df`, which may be derived from the table's current contents."""
        self.commit(self.draft(df), drop_all=True, marks=marks, sources=sources)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[str],
        marks: CommitMarkers | None = None,
        sources: CommitMarkers | None = None,
    ) -> None:
        """Drop the given partitions and append `df`. Existing files in other partitions are left untouched."""
        self.commit(
            self.draft(df), drop_partitions=partitions, marks=marks, sources=sources
        )

    def draft(self, df: DataFrame) -> StagedWrite:
        """Stage `df` without publishing it, so the caller can inspect the data before `commit`."""
        base_version = self.version()
        df = df.to(self.schema) if self.schema else df
        load_dir = self.location.unique_child("load=")
        if self.partition_by is None:
            df.write.parquet(load_dir.uri)
        else:
            write_partitioned(df, load_dir, self.partition_by)
        return StagedWrite(base_version, df.schema, self._folders_of(load_dir.name))

    def read_draft(self, staged_write: StagedWrite) -> DataFrame:
        """Read back the data from a staged write."""
        return self._scan(staged_write.folders, staged_write.schema)

    def commit(
        self,
        staged_write: StagedWrite,
        drop_partitions: Collection[str] = (),
        drop_all: bool = False,
        marks: CommitMarkers | None = None,
        sources: CommitMarkers | None = None,
    ) -> None:
        """Atomically drop the requested data, add the staged data and update the commit markers."""
        base_version = staged_write.base
        retained_folders = (
            []
            if drop_all
            else [
                f
                for f in base_version.folders
                if _parse_partition_value(f) not in drop_partitions
            ]
        )
        manifest = {
            "number": base_version.number + 1,
            "committed_at": make_filename_timestamp(),
            "schema": staged_write.schema.jsonValue(),
            "folders": [*retained_folders, *staged_write.folders],
            "marks": {**base_version.marks, **(marks or {})},
            "sources": sources or {},
        }
        try:
            (self._versions / _version_file(manifest["number"])).create_text(
                json.dumps(manifest)
            )
        except FileExistsError as error:
            raise RuntimeError(
                f"another job changed {self.location} during this write"
            ) from error

    def merge_loads(self) -> None:
        """Compact each partition that spans multiple loads into fewer, larger files."""
        folders = self.version().folders
        if self.partition_by is None:
            if len(folders) > 1:
                self.replace(self.read().hint("rebalance"))
        elif fragmented := [
            value
            for value, count in Counter(map(_parse_partition_value, folders)).items()
            if count > 1
        ]:
            self.replace_partitions(
                self.read(fragmented).hint("rebalance", self.partition_by), fragmented
            )

    def unused_folders(self, idle: timedelta) -> list[str]:
        """List the directories that have been unreferenced for the retention period `idle` and can be expired.

        `idle` must exceed both the longest job's runtime and the interval between mart builds.
        """
        cutoff = make_filename_timestamp(ago=idle)
        version = self.version()
        referenced = set(version.folders)
        while version.committed_at > cutoff:
            version = self.version(version.number - 1)
            referenced.update(version.folders)
        unreferenced = []
        for load_name in (
            name for name in self.location.names("load=*") if name < f"load={cutoff}"
        ):
            load_folders = set(self._folders_of(load_name))
            unreferenced += (
                sorted(load_folders - referenced)
                if load_folders & referenced
                else [load_name]
            )
        return [(self.location / folder).uri for folder in unreferenced]

    def select_statement(self) -> str:
        """Build a Spark SQL query that reads the latest version, for use in a catalog view."""
        version = self.version()
        if not version.folders:
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in version.schema
            )
            return f"SELECT {', '.join(null_exprs)} WHERE false"
        select_exprs = (
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in version.schema
        )
        pattern = f"{self.location.qualified()}/{{{','.join(version.folders)}}}"
        return f"SELECT {', '.join(select_exprs)} FROM parquet.`{pattern}` WITH (basePath = {self.location.sql_literal()})"

    def _folders_of(self, load_name: str) -> list[str]:
        if self.partition_by is None:
            return [load_name]
        return [
            f"{load_name}/{name}"
            for name in (self.location / load_name).names(f"{self.partition_by}=*")
        ]

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [(self.location / folder).uri for folder in folders]
        if not paths:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.schema(build_schema(schema, load=TEXT)).option(
            "basePath", self.location.uri
        )
        return reader.parquet(*paths).to(schema.toNullable())
