"""Spark column functions for byte-level BPE that match the output of the `tokenizers` library.

A short word is represented by an array of token boundaries and an array of merge ranks for adjacent tokens. Each
step finds the lowest rank, removes that boundary and recomputes the two neighbouring ranks. The step is vectorized
over all words in a batch with the same token count, as rows of one matrix. Words too long for repeated scans
use a heap to apply the same merges.

Edge cases: null text is treated as empty, a null id list decodes to an empty string, and null or unknown ids are
skipped. Invalid UTF-8 decodes to U+FFFD. Rows are processed independently, so duplicates and other columns have no
effect and there is no shuffle. Letter classification follows the Unicode version of the `regex` package.
"""

from __future__ import annotations

import heapq
import json
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from rainfare.llm.batches import (
    to_list_array,
    as_uint32_bytes,
    concat_bytes,
    list_lengths,
    map_column,
    lengths_to_offsets,
    encode_word_lists,
    text_or_empty,
)
from rainfare.sources.storage import Location

# Pre-tokenization pattern for byte-level BPE. Merges never cross word boundaries.
WORD_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SHORT_WORD_BYTES = 96
_NO_RANK = np.iinfo(np.uint32).max
_CHUNK_BYTES = 2 << 20


class BytePairCodec:
    """Column functions for the vocabulary in a `tokenizer.json`, which is read once and broadcast."""

    def __init__(self, tokenizer_file: Location):
        self._vocabulary = tokenizer_file.spark.sparkContext.broadcast(
            Vocabulary(tokenizer_file.read_text())
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an `array<int>` of token ids, without adding special tokens, truncating or padding."""
        vocab_bc = self._vocabulary
        return map_column(
            text_or_empty(text),
            lambda texts: vocab_bc.value.encode(texts),
            "array<int>",
            _CHUNK_BYTES,
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token ids to text, including special tokens."""
        vocab_bc = self._vocabulary
        return map_column(
            token_ids, lambda ids: vocab_bc.value.decode(ids), "string", _CHUNK_BYTES
        )

    def round_trip(self, text: Column | str, as_bytes: bool = False) -> Column:
        """Encode and decode text in one pass, returning a struct of `token_ids` and `decoded`.

        With `as_bytes`, the ids are packed as little-endian unsigned 32-bit integers instead of an array.
        """
        vocab_bc = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = vocab_bc.value.encode(texts)
            fields = [
                as_uint32_bytes(ids) if as_bytes else ids,
                vocab_bc.value.decode(ids),
            ]
            return pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

        result_type = (
            f"token_ids {'binary' if as_bytes else 'array<int>'}, decoded string"
        )
        return map_column(
            text_or_empty(text), encode_and_decode, result_type, _CHUNK_BYTES
        )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes keep their code point; others count up from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + index): byte for index, byte in enumerate(remapped)
    }


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token[name]
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "only plain byte-level BPE is supported, without normalizers, affixes or dropout"
        )


class Vocabulary:
    """The tokens and merge rules of a byte-level BPE model, used to encode and decode Arrow arrays."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        ]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._size = max(id_to_bytes) + 1
        # All unknown ids map to an extra empty entry at the end.
        self._spelling = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self._size + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            np.int32,
        )
        self._pairs = pd.Index(
            [vocab[left] * self._size + vocab[right] for left, right in merges],
            dtype="int64",
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = [self._words(text) for text in texts.to_pylist()]
        return encode_word_lists(
            pa.array(words, pa.list_(pa.string())), self._encode_words
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._spelling.take(
            np.where((ids >= 0) & (ids < self._size), ids, self._size)
        )
        texts = pc.binary_join(
            to_list_array(lengths_to_offsets(list_lengths(token_ids)), token_bytes), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    @cached_property
    def _special_pattern(self) -> regex.Pattern:
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        return regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

    def _words(self, text: str) -> list[str]:
        """Pre-tokenize text into words. Special tokens stay whole, and segments between them are split separately."""
        segments = enumerate(self._special_pattern.split(text))
        return list(
            chain(
                *(
                    [part] if i % 2 else WORD_PATTERN.findall(part, concurrent=False)
                    for i, part in segments
                )
            )
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word. `tokens` has one slot per byte, holding the id of the token that starts there, or -1."""
        lengths = pc.binary_length(words).to_numpy()
        offsets = lengths_to_offsets(lengths)
        tokens = self._byte_ids[np.frombuffer(concat_bytes(words), np.uint8)]
        is_special = pc.is_in(words, pa.array(self._special_ids, pa.string())).to_numpy(
            zero_copy_only=False
        )
        is_short = (lengths <= _SHORT_WORD_BYTES) & ~is_special
        self._merge_short_words(tokens, offsets[:-1][is_short], lengths[is_short])
        for word_index in np.flatnonzero(~is_short):
            word_tokens = tokens[offsets[word_index] : offsets[word_index + 1]]
            if is_special[word_index]:
                word_tokens[0], word_tokens[1:] = (
                    self._special_ids[words[word_index].as_py()],
                    -1,
                )
            else:
                word_tokens[:] = self._merge_long_word(word_tokens.tolist())
        token_starts = np.flatnonzero(tokens >= 0)
        return to_list_array(
            np.searchsorted(token_starts, offsets), tokens[token_starts]
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pair_keys = left_ids.astype(np.int64) * self._size + right_ids
        return (
            self._pairs.get_indexer(pair_keys.ravel())
            .astype(np.uint32)
            .reshape(pair_keys.shape)
        )

    def _merge_short_words(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge in place, grouping words by descending token count. Each merge moves a word into the next group."""
        max_width = int(lengths.max(initial=1))
        bounds = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width - 1), np.uint32)
        for width in range(max_width, 1, -1):
            new_bounds = (starts[lengths == width, None] + np.arange(width)).astype(
                np.int32
            )
            bounds = np.vstack([bounds, new_bounds])
            ranks = np.vstack(
                [
                    ranks,
                    self._ranks(tokens[new_bounds[:, :-1]], tokens[new_bounds[:, 1:]]),
                ]
            )
            bounds, ranks = self._merge_once(tokens, bounds, ranks)

    def _merge_once(
        self, tokens: np.ndarray, bounds: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's leftmost lowest-rank pair. Words with no mergeable pair are dropped from the result."""
        num_pairs = ranks.shape[1]
        best_pair = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(best_pair)), best_pair]
        can_merge = min_ranks != _NO_RANK
        bounds = bounds[can_merge]
        ranks = ranks[can_merge]
        best_pair = best_pair[can_merge]
        word_indices = np.arange(len(best_pair))
        tokens[bounds[word_indices, best_pair]] = self._merged_ids[min_ranks[can_merge]]
        tokens[bounds[word_indices, best_pair + 1]] = -1
        bounds = bounds[np.arange(num_pairs + 1) != best_pair[:, None] + 1].reshape(
            len(word_indices), num_pairs
        )
        ranks = ranks[np.arange(num_pairs) != best_pair[:, None]].reshape(
            len(word_indices), num_pairs - 1
        )
        for neighbour in (best_pair - 1, best_pair):
            rows = word_indices[(neighbour >= 0) & (neighbour < num_pairs - 1)]
            cols = neighbour[rows]
            ranks[rows, cols] = self._ranks(
                tokens[bounds[rows, cols]], tokens[bounds[rows, cols + 1]]
            )
        return bounds, ranks

    @cached_property
    def _rank_of_pair(self) -> dict[tuple[int, int], int]:
        return {
            divmod(pair_key, self._size): rank
            for rank, pair_key in enumerate(self._pairs.tolist())
        }

    def _merge_long_word(self, tokens: list[int]) -> list[int]:
        """Apply merges in the same order as for short words, using a heap so an n-byte word takes O(n log n)."""
        end = len(tokens)
        next_pos = list(range(1, end + 1))
        prev_pos = list(range(-1, end))

        def get_rank(start: int) -> int | None:
            has_pair = start >= 0 and next_pos[start] < end
            return (
                self._rank_of_pair.get((tokens[start], tokens[next_pos[start]]))
                if has_pair
                else None
            )

        heap = sorted(
            (rank, start)
            for start in range(end)
            if (rank := get_rank(start)) is not None
        )
        while heap:
            rank, start = heapq.heappop(heap)
            if rank != get_rank(start):
                continue
            right_pos = next_pos[start]
            tokens[start], tokens[right_pos] = int(self._merged_ids[rank]), -1
            next_pos[start], prev_pos[next_pos[right_pos]] = next_pos[right_pos], start
            for neighbour in (prev_pos[start], start):
                if (rank := get_rank(neighbour)) is not None:
                    heapq.heappush(heap, (rank, neighbour))
        return tokens
