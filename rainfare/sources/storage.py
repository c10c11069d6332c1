"""Locations on any file system or object store that the Spark session can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property
from os import PathLike
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

# Maps Hadoop `fs.s3a.*` settings to the equivalent PyArrow `S3FileSystem` arguments.
_S3A_TO_ARROW_OPTIONS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
}


def make_filename_timestamp(ago: timedelta = timedelta(0)) -> str:
    """Return the current UTC time minus `ago` as a filename-safe string that sorts chronologically."""
    return f"{datetime.now(UTC) - ago:%Y%m%dT%H%M%S%f}"


class Location:
    """A path or URI with basic file system operations to complement Spark's readers and writers."""

    def __init__(self, spark: SparkSession, uri: Location | PathLike | str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, child: str) -> Location:
        return self._on_same_file_system(f"{self.uri}/{child}")

    def _on_same_file_system(self, uri: str) -> Location:
        location = Location(self.spark, uri)
        location._file_system = self._file_system
        return location

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return self._on_same_file_system(self.uri.rpartition("/")[0])

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._file_system.makeQualified(self._path).toString()

    def sql_literal(self) -> str:
        """Return the fully qualified URI as a Spark SQL string literal."""
        return "'" + self.qualified().replace("\\", "\\\\").replace("'", "\\'") + "'"

    def unique_child(self, prefix: str) -> Location:
        """Return a unique child location. Names with the same prefix sort by their `make_filename_timestamp`."""
        return self / f"{prefix}{make_filename_timestamp()}-{uuid.uuid4().hex[:12]}"

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._path)

    def size_bytes(self) -> int:
        """Return the size of a file, or the total size of all files under a directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the children that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def matching(self, pattern: str) -> list[Location]:
        """Return the sorted locations that match a relative glob pattern of any depth."""
        return [
            self._on_same_file_system(status.getPath().toString())
            for status in self._matches(pattern)
        ]

    def data_files(self) -> list[Location]:
        """List files recursively, skipping files and directories whose names start with `_` or `.`."""
        files = []
        for status in self._file_system.listStatus(self._path):
            child = self._on_same_file_system(status.getPath().toString())
            if not child.name.startswith(("_", ".")):
                files += child.data_files() if status.isDirectory() else [child]
        return files

    def as_glob(self) -> str:
        """Return the URI with glob characters escaped, since Spark's readers treat every path as a glob."""
        return re.sub(r"[][{}*?\\]", r"\\\g<0>", self.uri)

    def parquet_columns(self) -> str:
        """Read the schema from a Parquet file's footer and return it as a string."""
        parquet = self.spark._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path, self._file_system.getConf()
        )
        with closing(parquet.ParquetFileReader.open(input_file)) as reader:
            return reader.getFileMetaData().getSchema().toString()

    def last_name(self, pattern: str = "*") -> str | None:
        """Return the last entry of `names` without fetching the others, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def _matches(self, pattern: str):
        return self._file_system.globStatus((self / pattern)._path) or []

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self) -> bytes:
        with closing(self._file_system.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Atomically create a small file. It must not already exist."""
        temp_file = self.parent.unique_child(".draft-")
        with closing(self._file_system.create(temp_file._path, False)) as stream:
            stream.write(content)
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        """Rename to `target`, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        self._file_system.mkdirs(target._path.getParent())
        if not self._file_system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def for_tasks(self) -> TaskFolder:
        """Return a directory handle for Python tasks. Supports mounted paths, HDFS, GCS and the session's S3 store."""
        uri = self._file_system.makeQualified(self._path).toUri()
        scheme = uri.getScheme()
        authority = uri.getAuthority() or ""
        path = uri.getPath()
        if scheme == "file":
            return TaskFolder(pyarrow.fs.LocalFileSystem(), path)
        if scheme == "s3a":
            s3a_conf = dict(self._file_system.getConf().getPropsWithPrefix("fs.s3a."))
            return TaskFolder(
                pyarrow.fs.S3FileSystem(**to_arrow_s3_options(s3a_conf)),
                authority + path,
            )
        return TaskFolder(
            *pyarrow.fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")
        )


def to_arrow_s3_options(s3a_conf: Mapping[str, str]) -> dict[str, str]:
    """Convert `fs.s3a.*` settings, given without that prefix, to PyArrow `S3FileSystem` options."""
    scheme = "http" if s3a_conf.get("connection.ssl.enabled") == "false" else "https"
    return {"scheme": scheme} | {
        option: s3a_conf[key]
        for key, option in _S3A_TO_ARROW_OPTIONS.items()
        if s3a_conf.get(key)
    }


@dataclass(frozen=True)
class TaskFolder:
    """A serializable handle to a shared directory, for tasks that need file names or formats Spark can't write."""

    file_system: pyarrow.fs.FileSystem
    root: str

    @contextmanager
    def create(self, name: str) -> Iterator[pyarrow.NativeFile]:
        """Write to a hidden temporary file unique to this attempt, then rename it to `name` on success."""
        parent_dir = f"{self.root}/{name}".rpartition("/")[0]
        temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
        self.file_system.create_dir(parent_dir)
        with self.file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as output:
            yield output
        self.file_system.move(temp_path, f"{self.root}/{name}")

    def open(self, name: str) -> pyarrow.NativeFile:
        """Open a file for range reads."""
        return self.file_system.open_input_file(f"{self.root}/{name}")


class TemporaryFolder(Location):
    """A new directory that is deleted when the application exits, or earlier by calling `remove`.

    These are the only locations that the library ever deletes.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent.unique_child(prefix))
        self._file_system = parent._file_system
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
