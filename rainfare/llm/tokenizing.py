"""Encode text as token ids using any vocabulary supported by the `tokenizers` library."""

import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rainfare.llm.batches import (
    to_list_array,
    get_chunk_slices,
    split_buffer,
    concat_bytes,
    lengths_to_offsets,
    encode_word_lists,
)
from rainfare.sources.storage import Location

_TOKEN_LISTS = pa.list_(pa.int32())
# Tokenizer output uses about 100 times as much memory as the input text.
_BYTES_PER_CALL = 1 << 15
# Batch words to amortize the tokenizer's per-text overhead (about the cost of one word). Long texts slow it down too.
_WORDS_PER_TEXT = 40
_TRAILING_PUNCTUATION = ".,;:!?"


class TextEncoder:
    """Callable that encodes an Arrow array of texts as token ids, without special tokens, truncation or padding.

    The vocabulary is serialized with the encoder, so executors don't need access to the file.
    """

    def __init__(self, tokenizer_file: Location):
        self._definition = tokenizer_file.read_text()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Each task has one core, so tokenizer threads would only compete with other tasks for CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [
                self._encode(texts[chunk])
                for chunk in get_chunk_slices(texts, _BYTES_PER_CALL)
            ]
        )

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_LISTS)


class WordEncoder(TextEncoder):
    """A `TextEncoder` that caches token ids by word on each worker.

    The tokenizer must use end-of-word markers, drop whitespace and split letters from punctuation. A text's ids are
    then the concatenation of its words' ids, so only cache misses are tokenized, which is several times faster.
    When the cache exceeds `cache_bytes`, the most recently added half is evicted.
    """

    def __init__(self, tokenizer_file: Location, cache_bytes: int = 64 << 20):
        super().__init__(tokenizer_file)
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.string())
        self._tokens = pa.array([], _TOKEN_LISTS)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return encode_word_lists(
            pc.ascii_split_whitespace(texts),
            lambda words: encode_word_lists(
                _split_trailing_punctuation(words), self._recall
            ),
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        while (
            len(self._words)
            and self._words.nbytes + self._tokens.nbytes > self._cache_bytes
        ):
            n_retained = len(self._words) // 2
            self._words, self._tokens = (
                self._words[:n_retained],
                self._tokens[:n_retained],
            )
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_alpha = np.asarray(pc.utf8_is_alpha(words.take(misses)))
        alpha_words = words.take(misses[is_alpha])
        non_alpha_words = words.take(misses[~is_alpha])
        cache_indices[np.concatenate([misses[is_alpha], misses[~is_alpha]])] = len(
            self._words
        ) + np.arange(len(misses))
        self._tokens = pa.concat_arrays(
            [
                self._tokens,
                self._encode_plain(alpha_words),
                super().__call__(non_alpha_words),
            ]
        )
        self._words = pa.concat_arrays([self._words, alpha_words, non_alpha_words])
        return self._tokens.take(cache_indices)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode alphabetic words as space-separated text, then split the result at end-of-word tokens.

        Falls back to encoding each word separately if the number of end-of-word tokens differs from the word count.
        """
        texts = pc.binary_join(
            to_list_array([*range(0, len(words), _WORDS_PER_TEXT), len(words)], words),
            " ",
        )
        tokens = super().__call__(texts).flatten()
        ends = np.flatnonzero(np.isin(tokens, self._word_end_ids, kind="table")) + 1
        return (
            to_list_array(np.append(0, ends), tokens)
            if len(ends) == len(words)
            else super().__call__(words)
        )

    @cached_property
    def _word_end_ids(self) -> np.ndarray:
        if not (suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None)):
            raise ValueError("this vocabulary marks no word ends; use a TextEncoder")
        return np.array(
            [
                token_id
                for token, token_id in self._tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.ListArray:
    """Split each word into [stem, trailing punctuation] if the stem ends in an ASCII letter, otherwise [word, ""].

    Non-ASCII letters may normalise to a letter plus a combining mark, which would be grouped with the punctuation.
    """
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    lengths = pc.binary_length(words).to_numpy()
    prefix_lengths = np.where(
        pc.ascii_is_alpha(pc.utf8_slice_codeunits(stems, -1)),
        pc.binary_length(stems),
        lengths,
    )
    offsets = lengths_to_offsets(
        np.column_stack([prefix_lengths, lengths - prefix_lengths]).ravel()
    )
    return to_list_array(
        2 * np.arange(len(words) + 1),
        split_buffer(concat_bytes(words), offsets, pa.string()),
    )
