"""Exactly-once sinks for writing micro-batches to tables.

After a restart, Spark may replay the last micro-batch. Each commit therefore records the batch ID
along with the data, and a table that has already committed that ID skips the batch.

These streams do not use watermarks. Files arrive weeks late, and a single pickup dated years ahead would advance the
watermark past every valid trip. State with one row per slot, city or hour is kept in Spark's state store.
State that grows with data volume is kept in the target table, where a batch touches only the affected months.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lit, row_number
from pyspark.sql.streaming import StreamingQuery

from rainfare.frames import distinct_periods
from rainfare.session import with_isolated_session
from rainfare.sources.scratch import materialize, scratch_scope
from rainfare.sources.storage import Location
from rainfare.sources.table import CommitMarkers, Table

_SMALL_STATE_PARTITIONS = 4

# Writes one micro-batch to a table and records the given markers in the same commit.
BatchWriter = Callable[[DataFrame, CommitMarkers], None]


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger interval for a streaming query.

    Without an interval, the query processes all available data and then stops.
    """

    checkpoint: Location | str
    interval_seconds: int | None = None


def for_each_batch(
    stream_df: DataFrame,
    run: StreamRun,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` at least once with each micro-batch and its ID.

    Scratch space is released after each batch.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", str(run.checkpoint)
    )
    if run.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{run.interval_seconds} seconds")
    return writer.foreachBatch(process_in_scratch_scope).start()


def write_exactly_once(
    stream_df: DataFrame,
    run: StreamRun,
    writers: Mapping[Table, BatchWriter],
    output_mode: str = "append",
    small_state: bool = False,
    store_batch: bool = False,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to every table exactly once, in the order of `writers`.

    Spark keeps one state store per shuffle partition and commits all of them on every batch. Set `small_state`
    to use only a few shuffle partitions, regardless of the session's setting.
    Set `store_batch` to materialize each batch first, when it is expensive to compute and read multiple times.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a query with a new checkpoint is not mistaken for a replay.
        marker_key = "stream:" + batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        pending_writers = [
            write
            for table, write in writers.items()
            if table.version().marks.get(marker_key, -1) < batch_id
        ]
        if not pending_writers:
            # Force evaluation, since the state store only advances when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
        elif store_batch:
            batch_df = materialize(batch_df)
        for write in pending_writers:
            write(batch_df, {marker_key: batch_id})

    if small_state:
        stream_df = with_isolated_session(
            stream_df, {"spark.sql.shuffle.partitions": str(_SMALL_STATE_PARTITIONS)}
        )
    return for_each_batch(stream_df, run, write_batch, output_mode)


def make_upsert_writer(table: Table, keys: Sequence[str]) -> BatchWriter:
    """Return a writer that upserts rows by `keys`. It rewrites the whole table, so the table should be small."""

    def upsert(df: DataFrame, markers: CommitMarkers) -> None:
        if table.version().number:
            combined_df = df.withColumn("_age", lit(0)).unionByName(
                table.read().withColumn("_age", lit(1))
            )
            recency_rank = row_number().over(Window.partitionBy(*keys).orderBy("_age"))
            df = (
                combined_df.withColumn("_age", recency_rank)
                .filter("_age = 1")
                .drop("_age")
            )
        table.replace(df, markers)

    return upsert


def merge_into(
    table: Table,
    partials_df: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    markers: CommitMarkers,
    affected_by: Callable[[DataFrame], Collection[str]] | None = None,
) -> None:
    """Merge a batch's partial aggregates into a partitioned table, rewriting only the affected partitions.

    `combine` aggregates the union of existing and new rows. `affected_by` selects the partitions to rewrite,
    which default to those the new rows belong to.
    """
    if not table.partitions():
        table.append(partials_df, markers)
        return
    new_df = materialize(partials_df)
    affected_partitions = (
        affected_by(new_df)
        if affected_by
        else distinct_periods(new_df, table.partition_by)
    )
    table.replace_partitions(
        combine(table.read(affected_partitions).unionByName(new_df)),
        affected_partitions,
        markers,
    )
