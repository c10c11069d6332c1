"""Utilities for processing Arrow batches in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from rainfare.tasks import RecordBatches, ship_library

CHUNK_BYTES = 1 << 20

_ROWS_PER_BATCH = 512
# A worker holds several copies of a batch, as input and output, and does not release that memory afterwards.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def map_column(
    column: Column,
    function: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `function` to a string or array column as an Arrow UDF, in chunks of about `chunk_bytes`.

    If the session has no Arrow batch size configured, this sets one suitable for long texts.
    """

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(values[chunk]) for chunk in get_chunk_slices(values, chunk_bytes)]
        )

    spark = SparkSession.active()
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return arrow_udf(apply_in_chunks, result_type)(column)


def get_chunk_slices(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return one or more row slices. A chunk may exceed `chunk_bytes`, but by less than the size of its last row."""
    is_list = isinstance(values, pa.ListArray)
    sizes = (
        pc.multiply(pc.list_value_length(values), 4)
        if is_list
        else pc.binary_length(values)
    )
    starts = lengths_to_offsets(sizes.fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(values)])
    ]


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each element, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def encode_word_lists(
    words: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each row's words into a flat list of token ids. Each distinct word is encoded only once."""
    dict_array = words.flatten().dictionary_encode()
    tokens = encode(dict_array.dictionary).take(dict_array.indices)
    return to_list_array(
        lengths_to_offsets(list_lengths(tokens))[
            lengths_to_offsets(list_lengths(words))
        ],
        tokens.flatten(),
    )


def concat_bytes(texts: pa.Array) -> pa.Buffer:
    return pc.binary_join(to_list_array([0, len(texts)], texts), "")[0].as_buffer()


def split_buffer(
    buffer: pa.Buffer, offsets: np.ndarray, dtype: pa.DataType
) -> pa.Array:
    """Split a buffer at `offsets` into a string or binary array without copying the data."""
    return pa.Array.from_buffers(
        dtype,
        len(offsets) - 1,
        [None, pa.array(offsets, pa.int32()).buffers()[1], buffer],
    )


def as_uint32_bytes(token_ids: pa.ListArray) -> pa.BinaryArray:
    """Pack each row's token ids as little-endian unsigned 32-bit integers."""
    buffer = pa.py_buffer(token_ids.flatten().to_numpy().astype("<u4"))
    return split_buffer(
        buffer, lengths_to_offsets(list_lengths(token_ids)) * 4, pa.binary()
    )


def iter_rows(batches: RecordBatches) -> Iterator[dict]:
    """Yield rows as dictionaries, converting a small slice at a time to limit memory use."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def rows_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> RecordBatches:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)
