"""Drop rows by their position in Parquet files, so that a corpus can be filtered without shuffling it.

A row id (`place`) consists of a file chunk id (`stretch`) and the row's index in that file (`number`). The ids to
drop are stored by chunk, and each task loads only those for the chunks it scans. No join or broadcast is needed.
"""

from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, shiftright, struct, xxhash64

from rainfare.session import get_shuffle_partitions
from rainfare.sources.scratch import materialize, create_scratch_folder
from rainfare.tasks import ship_library

_STRETCH_BITS = 18


def with_row_ids(df: DataFrame) -> DataFrame:
    """Wrap each row in a `row` struct and add `place`, a unique row id that is stable across scans.

    The input is materialized first if its rows don't map one-to-one to rows in Parquet files.
    """
    with suppress(AnalysisException):
        with_ids = _with_file_row_ids(df)
        if (
            with_ids.groupBy("place")
            .count()
            .filter("count > 1 OR place.number IS NULL")
            .isEmpty()
        ):
            return with_ids
    return _with_file_row_ids(materialize(df))


def _with_file_row_ids(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    chunk_id = xxhash64(
        metadata["file_path"], shiftright(metadata["row_index"], _STRETCH_BITS)
    )
    row_id = struct(chunk_id.alias("stretch"), metadata["row_index"].alias("number"))
    return df.select(struct("*").alias("row"), row_id.alias("place"))


def exclude_row_ids(df: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the original rows passed to `with_row_ids`, except those whose `place` is in `excluded_ids`."""
    spark = df.sparkSession
    n_partitions = get_shuffle_partitions(spark)
    location = create_scratch_folder(spark, "places") / "unwanted"
    row_ids = excluded_ids.select(
        "place.*", pmod("place.stretch", lit(n_partitions)).alias("part")
    )
    row_ids.repartition("part").sortWithinPartitions("part", "stretch").write.parquet(
        location.uri, partitionBy="part"
    )
    folder = location.for_tasks()
    written_partitions = {partition.name for partition in location.matching("part=*")}

    def compute_keep_mask(chunk_ids: pa.Array, row_indices: pa.Array) -> pa.Array:
        chunk_ids, row_indices, keep_mask = (
            chunk_ids.to_numpy(),
            row_indices.to_numpy(),
            np.ones(len(row_indices), bool),
        )
        for chunk_id in np.unique(chunk_ids).tolist():
            if (partition := f"part={chunk_id % n_partitions}") in written_partitions:
                in_chunk = chunk_ids == chunk_id
                chunk_filter = [("stretch", "=", chunk_id)]
                excluded = pq.read_table(
                    f"{folder.root}/{partition}",
                    filesystem=folder.file_system,
                    filters=chunk_filter,
                )
                keep_mask[in_chunk] = np.isin(
                    row_indices[in_chunk], excluded["number"], invert=True
                )
        return pa.array(keep_mask)

    ship_library(spark)
    return df.filter(
        arrow_udf(compute_keep_mask, "boolean")("place.stretch", "place.number")
    ).select("row.*")
