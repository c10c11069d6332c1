"""Helpers for running this library's Python code on Arrow batches inside Spark tasks."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rainfare.sources.scratch import get_checkpoint_root
from rainfare.sources.storage import Location, TemporaryFolder

RecordBatches = Iterator[pa.RecordBatch]

_PACKAGE_DIR = Path(__file__).parent
_SHIPPED_CONTEXTS: WeakSet[SparkContext] = WeakSet()
_SHIP_LOCK = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, whether or not it is installed there.

    This is a no-op if the library was loaded from an archive, since `--py-files` has already distributed it.
    """
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    source.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    source.read_bytes(),
                )
        archive_path = (
            TemporaryFolder(Location(spark, get_checkpoint_root(spark)), "library-")
            / "rainfare-sources.zip"
        )
        archive_path.create_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path.qualified())
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def map_batches(
    df: DataFrame,
    func: Callable[[RecordBatches], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Ship this library to the executors, then apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)
