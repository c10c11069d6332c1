"""Partitioned Parquet writes that avoid buffering all of a task's rows in memory."""

from pyspark.sql import DataFrame

from rainfare.session import with_isolated_session
from rainfare.sources.storage import Location

# Each open file buffers one row group, so these two limits bound memory use per task.
MAX_OPEN_FILES = 24
ROW_GROUP_BYTES = 16 * 1024 * 1024

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def write_partitioned(df: DataFrame, target: Location, *partition_cols: str) -> None:
    """Write `df` to a new location, partitioned by `partition_cols`, with one file per task and partition.

    By default, Spark sorts each task's rows to write one file at a time. Concurrent writers avoid that sort.
    Only a task that reaches `MAX_OPEN_FILES`, or the session's own limit, sorts its remaining rows, which can spill.
    """
    if df.sparkSession.conf.get(_OPEN_FILES_SETTING) == "0":
        df = with_isolated_session(df, {_OPEN_FILES_SETTING: str(MAX_OPEN_FILES)})
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        target.uri, partitionBy=list(partition_cols)
    )
