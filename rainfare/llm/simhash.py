"""Near-duplicate document detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

Each fingerprint is split into a ring of `max_distance + 1` segments. If two fingerprints differ in at most
`max_distance` bits, then some segment starts a chain in which every prefix stays within its proportional share
of `max_distance`. The leading segments of the chain are used as shuffle keys, the later ones prune candidates
that share a key, and only the remaining pairs get the full Hamming distance check. There are no false negatives.

Edge cases: null or blank text has fingerprint zero and is matched like any other. Each input row produces one
output row, even with duplicate rows or ids. A row with a null id is assigned its group's id, and null ids are
ignored when choosing that id. Columns other than `doc_id` and `text` are ignored, regardless of their names.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from rainfare.llm.batches import map_column, text_or_empty
from rainfare.llm.components import EDGE_SCHEMA, contract_to_stars, with_component_ids
from rainfare.llm.places import with_row_ids, exclude_row_ids
from rainfare.operators.lookup import join_lookup
from rainfare.sources.scratch import materialize
from rainfare.tasks import RecordBatches, map_batches

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BITS = 64
_HASHES_PER_BATCH = 1 << 15
# Skewed buckets are split into slices of about this many fingerprints. Each pair of slices is searched separately.
_SLICE_ROWS = 2048
# Above this many expected collisions per bucket, a longer key justifies the extra replication of each fingerprint.
_MAX_EXPECTED_COLLISIONS = 64


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits that are set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle is counted.
    A text with fewer than `shingle_words` words is treated as a single shingle.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_column(text_or_empty(text), compute_fingerprints, "long")


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + _HASHES_PER_BATCH].view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes), bitorder="little"),
        "little",
        signed=True,
    )


@dataclass(frozen=True)
class Pigeonring:
    """Pigeonring candidate filter for a given maximum Hamming distance."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < _BITS // 2:
            raise ValueError(
                f"the distance must be from 0 to {_BITS // 2 - 1}, not {self.max_distance}"
            )

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def budget(self, chain_length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of `chain_length` segments."""
        return chain_length * self.max_distance // self.segments

    def _half(self, index: int) -> int:
        """Return the bit mask of the half-segment at `index`, wrapping around the ring."""
        n_halves = 2 * self.segments
        low, high = (_BITS * (index % n_halves + step) // n_halves for step in (0, 1))
        return (1 << high) - (1 << low)

    def key_masks(self, chain_length: int) -> list[tuple[int, int]]:
        """Return (start segment, mask) pairs. A chain within budget matches on at least one mask for its start.

        Only a few half-segments can differ in such a chain, so there is one mask per combination of their positions.
        """
        mismatch_patterns = [
            mismatches
            for mismatches in combinations(
                range(2 * chain_length), self.budget(chain_length)
            )
            if all(
                count <= self.budget(half // 2 + 1)
                for count, half in enumerate(mismatches, 1)
            )
        ]
        return [
            (
                start,
                sum(
                    self._half(2 * start + half)
                    for half in range(2 * chain_length)
                    if half not in mismatches
                ),
            )
            for start in range(self.segments)
            for mismatches in mismatch_patterns
        ]

    def keyed_length(self, n_fingerprints: int) -> int:
        """Return the shortest chain length with acceptably few expected key collisions. Affects performance only."""
        for chain_length in range(1, self.segments):
            if n_fingerprints <= _MAX_EXPECTED_COLLISIONS * 2 ** (
                (chain_length + 1) * _BITS / (2 * self.segments)
            ):
                return chain_length
        return self.segments

    def near(self, differences: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of XORed pairs that pass the chain filter from `starts` and the full Hamming check."""
        masks = np.array(
            [
                self._half(2 * i) | self._half(2 * i + 1)
                for i in range(2 * self.segments)
            ],
            np.uint64,
        )
        indices = np.arange(len(differences))
        distances = 0
        for chain_length in range(1, self.segments):
            distances = distances + np.bitwise_count(
                differences[indices] & masks[starts[indices] + chain_length - 1]
            )
            within_budget = distances <= self.budget(chain_length)
            indices = indices[within_budget]
            distances = distances[within_budget]
        return indices[np.bitwise_count(differences[indices]) <= self.max_distance]


def find_fingerprint_edges(
    nodes: DataFrame,
    max_distance: int = MAX_DISTANCE,
    key_segments: int | None = None,
    slice_rows: int = _SLICE_ROWS,
) -> DataFrame:
    """Return `EDGE_SCHEMA` edges between the distinct fingerprints in column `node`.

    The edges form the same connected components as the full set of pairs within `max_distance`.
    """
    ring = Pigeonring(max_distance)
    masks = ring.key_masks(key_segments or ring.keyed_length(nodes.count()))
    keyed_nodes = nodes.select(
        "node", inline(array(*(_bucket_key(start, mask) for start, mask in masks)))
    )
    buckets = (
        _split_skewed_buckets(keyed_nodes, slice_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return map_batches(buckets, partial(_search, ring), EDGE_SCHEMA)


def _bucket_key(start: int, mask: int) -> Column:
    mask_col = lit(int(np.uint64(mask).view(np.int64))).cast("long")
    bucket = xxhash64(lit(start), mask_col, col("node").bitwiseAND(mask_col))
    return struct(lit(start).alias("start"), bucket.alias("bucket"))


def _split_skewed_buckets(keyed_nodes: DataFrame, slice_rows: int) -> DataFrame:
    """Split each skewed bucket into slices and replace it with one bucket per pair of slices."""
    slice_counts = keyed_nodes.groupBy("bucket").agg(
        ceil(F.count("*") / slice_rows).alias("slices")
    )
    joined = join_lookup(
        keyed_nodes, slice_counts.filter("slices > 2"), "bucket", spread_by="node"
    )
    slice_id = pmod(xxhash64("node"), col("slices"))
    other_slice_ids = array_remove(
        sequence(lit(0).cast("long"), col("slices") - 1), slice_id
    )
    replicated = joined.select("*", explode_outer(other_slice_ids).alias("other"))
    bucket = xxhash64("bucket", least(slice_id, "other"), greatest(slice_id, "other"))
    return replicated.select(bucket.alias("bucket"), "start", "node")


def _search(ring: Pigeonring, batches: RecordBatches) -> RecordBatches:
    return contract_to_stars(
        pairs
        for batch in _rebatch_by_bucket(batches)
        for pairs in _find_near_pairs(ring, batch)
    )


def _rebatch_by_bucket(batches: RecordBatches) -> RecordBatches:
    """Rebatch rows sorted by bucket so that no bucket spans multiple batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        buckets = combined["bucket"].to_numpy()
        last_bucket_start = int(np.searchsorted(buckets, buckets[-1]))
        yield combined[:last_bucket_start]
        pending = [combined[last_bucket_start:]]
    yield from pending


def _find_near_pairs(
    ring: Pigeonring, batch: pa.RecordBatch
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield near-duplicate pairs by comparing each row with later rows in its bucket, one offset at a time."""
    buckets, starts, nodes = (
        batch[name].to_numpy() for name in ("bucket", "start", "node")
    )
    bucket_ends = np.searchsorted(buckets, buckets, side="right")
    left, offset = np.arange(len(nodes)), 1
    while len(left := left[left + offset < bucket_ends[left]]):
        matches = left[
            ring.near(
                (nodes[left] ^ nodes[left + offset]).view(np.uint64), starts[left]
            )
        ]
        yield nodes[matches], nodes[matches + offset]
        offset += 1


def _assign_duplicate_groups(
    fingerprinted: DataFrame, id_column: str, max_distance: int
) -> DataFrame:
    materialized = materialize(fingerprinted)
    nodes = materialize(materialized.select("node").distinct())
    return with_component_ids(
        materialized, find_fingerprint_edges(nodes, max_distance), id_column
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (the minimum id in its connected component)."""
    fingerprinted = documents.select(
        "doc_id", simhash("text", shingle_words).alias("node")
    )
    grouped = _assign_duplicate_groups(fingerprinted, "doc_id", max_distance)
    return grouped.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the minimum id in each near-duplicate group, preserving all columns.

    Ties on `doc_id` are broken by text hash, then by row id. The texts are scanned twice
    and never shuffled.
    """
    indexed = with_row_ids(documents)
    doc_id = col("row.doc_id")
    text = col("row.text")
    sort_key = struct(
        doc_id.isNull().alias("unnamed"),
        doc_id,
        xxhash64(text).alias("text_hash"),
        "place",
    )
    fingerprinted = indexed.select(
        sort_key.alias("identity"), simhash(text, shingle_words).alias("node")
    )
    duplicates = _assign_duplicate_groups(
        fingerprinted, "identity", max_distance
    ).filter("identity.place != component_id.place")
    return exclude_row_ids(indexed, duplicates.select("identity.place"))
