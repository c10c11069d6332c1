"""Store a corpus as a single stream of token ids in `doc_id` order, in compressed shards that support range reads.

A shard file contains patched frame-of-reference (PFOR) blocks, followed by an index and a footer. The index holds
the byte offset of each block plus the end offset, the token offset of each document plus the end offset, the
document ids, and a null mask for those ids. A Parquet manifest lists the shards and their start offsets in the
stream. It is written last, and unlisted files, such as those left by a failed task, are never read.

Edge cases: null text is treated as empty and still gets an end-of-document token. Null ids sort last. Rows with
duplicate ids are all kept, ordered by text hash. An empty table produces an empty manifest. Other columns are ignored.
"""

import struct
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64

from rainfare.llm.batches import (
    to_list_array,
    as_uint32_bytes,
    get_chunk_slices,
    list_lengths,
    lengths_to_offsets,
    iter_rows,
    text_or_empty,
)
from rainfare.llm.frame_of_reference import (
    BLOCK_VALUES,
    WIDTH_PERCENTILE,
    decode_blocks,
    encode_blocks,
)
from rainfare.operators.ranking import with_exclusive_prefix_sum
from rainfare.session import get_shuffle_partitions
from rainfare.sources.scratch import materialize
from rainfare.sources.storage import Location, TaskFolder
from rainfare.tasks import RecordBatches, map_batches

SHARD_TOKENS = 1 << 28

_MAGIC = b"PFORTOK1"
# Block count, document count and magic bytes.
_FOOTER = struct.Struct("<qq8s")
_MANIFEST_SCHEMA = "file string, start long, n_tokens long, n_documents long"
_TEXT_BYTES_PER_BATCH = 8 << 20
_TOKENS_PER_BATCH = 1 << 17


class TokenShards:
    """A directory of token shard files and their manifest."""

    def __init__(self, location: Location):
        self.spark = location.spark
        self.location = location

    def write(
        self,
        documents: DataFrame,
        encoder: Callable[[pa.Array], pa.ListArray],
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
        percentile: float = WIDTH_PERCENTILE,
    ) -> None:
        """Tokenize each `text`, append `end_id`, and write the token ids. The directory must not contain a corpus yet.

        The texts are sorted in a single shuffle. Each task then writes its range partition, rolling over to a new
        shard after reaching `shard_tokens`. Each block uses the bit width that fits `percentile` percent of its ids.
        """
        manifest = self.location / "manifest"
        if (manifest / "_SUCCESS").exists():
            raise FileExistsError(manifest.uri)
        texts = documents.select(
            col("doc_id").cast("long"), text_or_empty("text").alias("text")
        )
        # The input partition id is the last sort key, to spread heavily duplicated rows across range partitions.
        sorted_texts = texts.withColumns(
            {"text_hash": xxhash64("text"), "split": spark_partition_id()}
        ).orderBy(asc_nulls_last("doc_id"), "text_hash", "split")
        encode = partial(
            _encode_batches, self.spark.sparkContext.broadcast(encoder), end_id
        )
        write_shards = partial(
            _write_shards, self.location.for_tasks(), shard_tokens, percentile
        )
        schema = "task long, number long, file string, n_tokens long, n_documents long"
        shards = materialize(
            map_batches(
                sorted_texts, lambda batches: write_shards(encode(batches)), schema
            )
        )
        shards_with_offsets = with_exclusive_prefix_sum(
            shards, "start", "n_tokens", order=["task", "number"]
        )
        shards_with_offsets.drop("task", "number").write.mode("append").parquet(
            manifest.uri
        )

    def manifest(self) -> DataFrame:
        """Read the manifest, with one row per shard: `file`, `start` (stream offset), `n_tokens` and `n_documents`."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            (self.location / "manifest").uri
        )

    def read(self, as_bytes: bool = False) -> DataFrame:
        """Read the shards as one row per document: `doc_id`, `start` (stream offset), `n_tokens` and `token_ids`.

        With `as_bytes`, the token ids are packed as little-endian uint32 bytes instead of an array.
        """
        shards = self.manifest().repartition(get_shuffle_partitions(self.spark))
        schema = f"doc_id long, start long, n_tokens long, token_ids {'binary' if as_bytes else 'array<long>'}"
        return map_batches(
            shards,
            partial(_read_documents, self.location.for_tasks(), as_bytes),
            schema,
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Read tokens [start, stop) as consecutive chunks with `start` offsets, fetching only overlapping blocks."""
        folder = self.location.for_tasks()

        def read_chunks(batches: RecordBatches) -> RecordBatches:
            for shard in iter_rows(batches):
                local_start = max(start - shard["start"], 0)
                local_stop = min(stop - shard["start"], shard["n_tokens"])
                with folder.open(shard["file"]) as file:
                    reader = ShardReader(file)
                    for offset in range(local_start, local_stop, _TOKENS_PER_BATCH):
                        token_ids = reader.tokens(
                            offset, min(offset + _TOKENS_PER_BATCH, local_stop)
                        ).astype(np.int64)
                        yield pa.record_batch(
                            {
                                "start": [shard["start"] + offset],
                                "token_ids": [token_ids],
                            }
                        )

        shards = self.manifest().filter(
            (col("start") < stop) & (col("start") + col("n_tokens") > start)
        )
        shards = shards.repartition(get_shuffle_partitions(self.spark))
        return map_batches(shards, read_chunks, "start long, token_ids array<long>")


class ShardWriter:
    """Appends documents to a shard file, buffering only the index and one partial block in memory."""

    def __init__(self, output: pa.NativeFile, percentile: float = WIDTH_PERCENTILE):
        self._output = output
        self._percentile = percentile
        self._block_sizes = []
        self._doc_ids = []
        self._lengths = []
        self._unfinished = np.empty(0, np.uint32)
        self.n_tokens = self.n_documents = 0

    def append(
        self, doc_ids: pa.Array, lengths: np.ndarray, tokens: np.ndarray
    ) -> None:
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self.n_tokens += len(tokens)
        self.n_documents += len(lengths)
        tokens = np.concatenate([self._unfinished, tokens])
        full_blocks, self._unfinished = np.split(
            tokens, [len(tokens) - len(tokens) % BLOCK_VALUES]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._unfinished)
        block_sizes = np.concatenate(self._block_sizes)
        doc_ids = pa.concat_arrays(self._doc_ids)
        for section in (
            lengths_to_offsets(block_sizes),
            lengths_to_offsets(np.concatenate(self._lengths)),
            doc_ids.fill_null(0),
        ):
            self._output.write(np.asarray(section, "<i8"))
        self._output.write(np.asarray(doc_ids.is_null(), np.uint8))
        self._output.write(_FOOTER.pack(len(block_sizes), len(doc_ids), _MAGIC))

    def _write_blocks(self, tokens: np.ndarray) -> None:
        for start in range(0, len(tokens), _TOKENS_PER_BATCH):
            encoded, block_sizes = encode_blocks(
                tokens[start : start + _TOKENS_PER_BATCH], self._percentile
            )
            self._output.write(encoded)
            self._block_sizes.append(block_sizes)


class ShardReader:
    """Reads token ranges from an open shard file, e.g. for a training job's data loader."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        n_blocks, self._n_documents, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        if magic != _MAGIC:
            raise ValueError("not a whole token shard")
        self._flags_at = footer_offset - self._n_documents
        self._ids_at = self._flags_at - 8 * self._n_documents
        self._document_starts_at = self._ids_at - 8 * (self._n_documents + 1)
        self._block_starts_at = self._document_starts_at - 8 * (n_blocks + 1)

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token offsets in the shard. A final offset holds the total token count."""
        is_null = self._numbers(self._flags_at, self._n_documents, "?")
        doc_ids = pa.array(self._numbers(self._ids_at, self._n_documents), mask=is_null)
        return doc_ids, self._numbers(self._document_starts_at, self._n_documents + 1)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in [start, stop). The range must be within the shard."""
        start_block = start // BLOCK_VALUES
        stop_block = -(-stop // BLOCK_VALUES)
        offsets = self._numbers(
            self._block_starts_at + 8 * start_block, stop_block - start_block + 1
        )
        values = decode_blocks(
            self._numbers(offsets[0], offsets[-1] - offsets[0], "u1"),
            offsets[:-1] - offsets[0],
        )
        return values[
            start - start_block * BLOCK_VALUES : stop - start_block * BLOCK_VALUES
        ]

    def _numbers(self, offset: int, count: int, dtype: str = "<i8") -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(count * np.dtype(dtype).itemsize, offset), dtype
        )


_EncodedBatches = Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]


def _encode_batches(
    encoder: Broadcast, end_id: int, batches: RecordBatches
) -> _EncodedBatches:
    """Tokenize documents in chunks, yielding (document ids, token counts, concatenated tokens) for each chunk."""
    for batch in batches:
        for row_slice in get_chunk_slices(batch["text"], _TEXT_BYTES_PER_BATCH):
            token_ids = encoder.value(batch["text"][row_slice])
            # Copy the ids, because a slice would keep the batch's texts in memory for as long as the shard is open.
            doc_ids = pa.concat_arrays([batch["doc_id"][row_slice]])
            for chunk in get_chunk_slices(token_ids):
                lengths = list_lengths(token_ids[chunk])
                tokens = token_ids[chunk].flatten().to_numpy().astype(np.uint32)
                yield doc_ids[chunk], lengths + 1, np.insert(
                    tokens, np.cumsum(lengths), end_id
                )


def _write_shards(
    folder: TaskFolder, shard_tokens: int, percentile: float, runs: _EncodedBatches
) -> RecordBatches:
    partition_id = TaskContext.get().partitionId()
    for shard_index, first_chunk in enumerate(runs):
        file_name = (
            f"tokens-{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex[:12]}.pfor"
        )
        with folder.create(file_name) as output:
            writer = ShardWriter(output, percentile)
            for chunk in chain([first_chunk], runs):
                writer.append(*chunk)
                if writer.n_tokens >= shard_tokens:
                    break
            writer.finish()
        counts = {"n_tokens": writer.n_tokens, "n_documents": writer.n_documents}
        yield pa.RecordBatch.from_pylist(
            [{"task": partition_id, "number": shard_index, "file": file_name} | counts]
        )


def _read_documents(
    folder: TaskFolder, as_bytes: bool, batches: RecordBatches
) -> RecordBatches:
    for shard in iter_rows(batches):
        with folder.open(shard["file"]) as file:
            reader = ShardReader(file)
            doc_ids, offsets = reader.documents()
            chunk_boundaries = (
                np.flatnonzero(np.diff(offsets[:-1] // _TOKENS_PER_BATCH)) + 1
            )
            for start_doc, stop_doc in pairwise(
                [0, *chunk_boundaries.tolist(), len(doc_ids)]
            ):
                chunk_offsets = offsets[start_doc : stop_doc + 1]
                token_ids = to_list_array(
                    chunk_offsets - chunk_offsets[0],
                    reader.tokens(int(chunk_offsets[0]), int(chunk_offsets[-1])),
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[start_doc:stop_doc],
                        "start": shard["start"] + chunk_offsets[:-1],
                        "n_tokens": np.diff(chunk_offsets),
                        "token_ids": (
                            as_uint32_bytes(token_ids)
                            if as_bytes
                            else token_ids.cast(pa.list_(pa.int64()))
                        ),
                    }
                )
