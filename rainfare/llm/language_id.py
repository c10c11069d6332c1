"""Language identification using averaged embeddings of hashed subwords and a linear softmax (Joulin et al., 2016).

Subwords are the character 1- to 4-grams of a lower-cased word, including its two boundaries. Spark takes a bounded
sample of labelled documents and extracts subwords; the model is then fitted with stochastic gradient descent in
NumPy. Part of the sample is held out to calibrate the scores, using a temperature that depends on text length. A score
is the calibrated probability among the trained languages, multiplied by the fraction of the text covered by their
alphabet. Texts with a low score are rejected. Prediction reads every character of every text and needs no shuffle.

Edge cases: a text that is null or has no letters is labelled `und` with score 0 and rejected. Such rows, and those
without `lang`, are excluded from training; training texts are deduplicated. A model fitted on no data labels every
text `und`, but has no basis for rejecting texts with letters, so it accepts them. Columns other than `doc_id`, `text`
and `lang` are ignored.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, shiftrightunsigned, xxhash64

from rainfare.llm.batches import (
    to_list_array,
    map_column,
    lengths_to_offsets,
    text_or_empty,
)
from rainfare.llm.saving import load_fields, save_fields
from rainfare.operators.lookup import join_lookup
from rainfare.sources.scratch import materialize
from rainfare.sources.storage import Location

UNDETERMINED = "und"
MAX_EXAMPLES = 8000
SPANS_PER_EXAMPLE = 8
MIN_CONFIDENCE = 0.6

_MAX_SUBWORD_LENGTH = 4
_BUCKET_BITS = 18
_DIMENSIONS = 16
_POSITIONS_PER_BATCH = 1 << 14

# Span length in characters. Each example consists of evenly spaced spans of its text.
_SPAN = 32
_SPAN_WITH_TAIL = _SPAN + _MAX_SUBWORD_LENGTH - 1
# Training and calibration use segments of all these lengths, so that the model also handles short texts.
_SEGMENT_LENGTHS = (4, 8, 16, 32, 64)
_CALIBRATION_SHARE = 8
_BATCH, _MIN_STEPS, _EPOCHS = 32, 1500, 12
_EMBEDDING_RATE, _SOFTMAX_RATE = 0.3, 0.002

_PREDICTION_SCHEMA = "lang string, score double, accepted boolean"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier made up of subword bucket `embeddings`, softmax `weights` and calibration parameters.

    `alphabet` flags the buckets of the characters seen during fitting. The logits of a text of n characters are
    multiplied by `sharpness * min(n, longest) ** growth`.
    """

    languages: tuple[str, ...]
    alphabet: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    growth: float = 0.5
    longest: int = SPANS_PER_EXAMPLE * _SPAN

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        n_spans: int = SPANS_PER_EXAMPLE,
        seed: int = 0,
    ) -> LanguageModel:
        """Train on the `text` and `lang` of at most `max_examples` documents, stratified evenly by language.

        Each document contributes `n_spans` evenly spaced spans of 32 characters, so that long and short texts have
        equal weight. These two limits bound the data collected to the driver, at 140 bytes per span.
        """
        if n_spans * _SPAN < max(_SEGMENT_LENGTHS):
            raise ValueError(
                f"an example needs at least {max(_SEGMENT_LENGTHS) // _SPAN} spans, not {n_spans}"
            )
        sample = _sample_examples(documents, max_examples, n_spans, seed)
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        spans = sample["spans"].combine_chunks().flatten().to_numpy().view(np.uint32)
        windows = sliding_window_view(
            spans.reshape(-1, n_spans, _SPAN_WITH_TAIL), _MAX_SUBWORD_LENGTH, axis=2
        )
        alphabet = np.zeros(1 << _BUCKET_BITS, bool)
        alphabet[_subword_buckets(np.unique(spans)[:, None])[0]] = True
        # The sample is sorted by language, so even the rarest language keeps its first examples for training.
        is_holdout = (
            np.arange(len(labels)) - np.searchsorted(labels, labels) + 1
        ) % _CALIBRATION_SHARE == 0
        parameters = _train_sgd(
            windows, labels, np.flatnonzero(~is_holdout), len(languages), seed
        )
        model = cls(tuple(languages), alphabet, *parameters, longest=n_spans * _SPAN)
        return model._calibrated(
            windows[is_holdout],
            sample["length"].to_numpy()[is_holdout],
            labels[is_holdout],
        )

    @classmethod
    def load(cls, file: Location) -> LanguageModel:
        fields = load_fields(file)
        return cls(**fields | {"languages": tuple(fields["languages"].tolist())})

    def save(self, file: Location) -> None:
        save_fields(self, file)

    def predict(
        self, text: Column | str, min_confidence: float = MIN_CONFIDENCE
    ) -> Column:
        """Return a struct of the predicted `lang`, its `score` from 0 to 1, and `accepted` if that is high enough."""
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_column(
            text_or_empty(text),
            lambda texts: broadcast_model.value._predict(texts, min_confidence),
            _PREDICTION_SCHEMA,
        )

    def keep_accepted(
        self, documents: DataFrame, min_confidence: float = MIN_CONFIDENCE
    ) -> DataFrame:
        """Filter to documents whose language prediction is accepted at `min_confidence`, preserving all columns."""
        return documents.filter(self.predict("text", min_confidence)["accepted"])

    def _predict(self, texts: pa.Array, min_confidence: float) -> pa.StructArray:
        strings = texts.to_pylist()
        has_letter = np.array([any(map(str.isalpha, text)) for text in strings], bool)
        predictions = np.full(len(strings), UNDETERMINED, object)
        scores = np.zeros(len(strings))
        accepted = has_letter
        if self.languages:
            logits, lengths, coverage = self._read(strings)
            language_scores = (self._chances(logits, lengths) * coverage[:, None])[
                has_letter
            ]
            predictions[has_letter] = np.array(self.languages, object)[
                language_scores.argmax(axis=1)
            ]
            scores[has_letter] = language_scores.max(axis=1)
            accepted = has_letter & (scores >= min_confidence)
        fields = [pa.array(predictions, pa.string()), scores, accepted]
        return pa.StructArray.from_arrays(fields, ["lang", "score", "accepted"])

    @cached_property
    def _narrowest_factors(self) -> tuple[np.ndarray, np.ndarray]:
        """The lookup table and output weights for inference.

        Averaging is linear, so with few languages it is cheaper to apply the weights to the embeddings first.
        """
        if len(self.languages) < _DIMENSIONS:
            return self.embeddings @ self.weights, np.eye(len(self.languages))
        return self.embeddings, self.weights

    def _read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's mean-embedding logits, its length, and the fraction of it covered by the alphabet."""
        table, weights = self._narrowest_factors
        windows, offsets = _windows(texts)
        lengths = np.diff(offsets)
        sums = np.zeros((len(texts), table.shape[1]))
        known_char_counts = np.zeros(len(texts))
        for start in range(0, offsets[-1], _POSITIONS_PER_BATCH):
            stop = min(start + _POSITIONS_PER_BATCH, offsets[-1])
            subwords = _subword_buckets(windows[start:stop])
            vectors = sum(table.take(buckets, axis=0) for buckets in subwords)
            text_indices = np.flatnonzero(
                (offsets[:-1] < stop) & (offsets[1:] > start) & (lengths > 0)
            )
            text_starts = np.maximum(offsets[text_indices] - start, 0)
            sums[text_indices] += np.add.reduceat(
                vectors.astype(np.float64), text_starts
            )
            known_char_counts[text_indices] += np.add.reduceat(
                self.alphabet.take(subwords[0]), text_starts, dtype=np.int32
            )
        divisors = np.maximum(lengths, 1)
        return (
            sums @ weights / (_MAX_SUBWORD_LENGTH * divisors[:, None]),
            lengths,
            known_char_counts / divisors,
        )

    def _chances(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities. Lengths are capped so confidence stops growing past the calibrated range."""
        return _softmax(
            logits
            * (self.sharpness * np.clip(lengths, 1, self.longest) ** self.growth)[
                :, None
            ]
        )

    def _calibrated(
        self, windows: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> LanguageModel:
        """Return the model whose temperature minimizes log loss on held-out examples truncated to various lengths."""
        if not len(labels):
            return self
        segment_lengths = sorted({*_SEGMENT_LENGTHS, self.longest})
        by_position = windows.reshape(len(labels), self.longest, -1).swapaxes(0, 1)
        prefix_sums = accumulate(
            self.embeddings[_subword_buckets(column)].mean(axis=0)
            for column in by_position
        )
        means = [
            total / count
            for count, total in enumerate(prefix_sums, 1)
            if count in segment_lengths
        ]
        logits = np.vstack(means) @ self.weights
        lengths = np.concatenate(
            [np.minimum(lengths, segment_length) for segment_length in segment_lengths]
        )
        label_indices = np.arange(len(logits)), np.tile(labels, len(segment_lengths))
        # Cap the exponent at 0.5; above that, hash collisions from unseen subwords would inflate confidence.
        grid = product(np.geomspace(0.1, 10, 21), np.linspace(0, 0.5, 6))
        candidates = (
            replace(self, sharpness=float(scale), growth=float(exponent))
            for scale, exponent in grid
        )
        return max(
            candidates,
            key=lambda model: np.log(
                model._chances(logits, lengths)[label_indices] + 1e-9
            ).sum(),
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@cache
def _word_char_mask() -> np.ndarray:
    """Return a mask, indexed by code point, of Unicode letters and combining marks."""
    return np.array(
        [
            unicodedata.category(chr(code_point))[0] in "LM"
            for code_point in range(sys.maxunicode + 1)
        ]
    )


def _windows(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return sliding windows of code points, and each text's start offset followed by the final end offset.

    Each text is reduced to its letters, with a zero as the boundary marker before each word.
    """
    lowered = [" " + text.lower() for text in texts]
    code_points = np.frombuffer(("".join(lowered) + " ").encode("utf-32-le"), "<u4")
    in_word = _word_char_mask().take(code_points)
    positions = np.flatnonzero(in_word[:-1] | in_word[1:])
    letters = np.concatenate(
        [
            (code_points * in_word).take(positions),
            np.zeros(_MAX_SUBWORD_LENGTH, np.uint32),
        ]
    )
    return sliding_window_view(letters, _MAX_SUBWORD_LENGTH), np.searchsorted(
        positions, lengths_to_offsets(list(map(len, lowered)))
    )


def _subword_buckets(windows: np.ndarray) -> list[np.ndarray]:
    """Return the hash bucket at every position for each subword length. Subwords are zero-padded past the word end."""
    buckets, hashes, in_word = [], np.uint32(1), True
    for offset in range(windows.shape[-1]):
        code_points = windows[..., offset] * in_word
        # Fibonacci (golden ratio) hashing, with an xorshift between steps to mix in the high bits.
        hashes = (hashes ^ (hashes >> 15) ^ code_points) * np.uint32(0x9E3779B1)
        buckets.append((hashes >> (32 - _BUCKET_BITS)).astype(np.intp))
        if offset:
            in_word = code_points != 0
    return buckets


def _sample_examples(
    documents: DataFrame, max_examples: int, n_spans: int, seed: int
) -> pa.Table:
    """Sample deduplicated examples, sorted by `lang`. Sampling is hash-based, so it is independent of file layout."""
    labelled_df = documents.select("doc_id", "text", col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    lang_counts = materialize(labelled_df.groupBy("lang").count())
    sample_rates = lang_counts.select(
        "lang",
        (max_examples / max(lang_counts.count(), 1) / col("count")).alias("rate"),
    )
    sample_key = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 11)
        / 2**53
        / col("rate")
    )
    sampled_df = (
        join_lookup(labelled_df, sample_rates, "lang", spread_by="doc_id")
        .withColumn("draw", sample_key)
        .filter("draw < 1")
    )
    example = map_column(
        text_or_empty("text"),
        partial(_extract_spans, n_spans),
        "length long, spans array<int>",
    )
    text_hash = xxhash64("text").alias("text_hash")
    examples = materialize(
        sampled_df.select("lang", "draw", text_hash, example.alias("example"))
    )
    distinct_df = (
        examples.filter("example.length > 0")
        .groupBy("lang", "text_hash")
        .agg(F.min("draw").alias("draw"), first("example").alias("example"))
    )
    limited_df = (
        distinct_df.orderBy("draw", "text_hash")
        .limit(max_examples)
        .select("lang", "text_hash", "example.*")
    )
    return limited_df.toArrow().sort_by(
        [("lang", "ascending"), ("text_hash", "ascending")]
    )


def _extract_spans(n_spans: int, texts: pa.Array) -> pa.StructArray:
    """Extract evenly spaced spans of code points from each text, wrapping around if the text is too short."""
    windows, offsets = _windows(texts.to_pylist())
    lengths = np.diff(offsets)
    span_indices, char_offsets = np.divmod(
        np.arange(n_spans * _SPAN_WITH_TAIL), _SPAN_WITH_TAIL
    )
    strides = np.maximum(lengths // n_spans, _SPAN)[:, None]
    positions = (
        offsets[:-1, None]
        + (span_indices * strides + char_offsets) % np.maximum(lengths, 1)[:, None]
    )
    spans = to_list_array(
        np.arange(len(texts) + 1) * len(char_offsets),
        windows[positions.ravel(), 0].astype(np.int32),
    )
    return pa.StructArray.from_arrays([lengths, spans], ["length", "spans"])


def _train_sgd(
    windows: np.ndarray,
    labels: np.ndarray,
    train_indices: np.ndarray,
    n_languages: int,
    seed: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and weights by mini-batch SGD on cross-entropy loss, with linear learning rate decay.

    Embeddings are initialized to zero, so unseen subwords do not favour any language.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((1 << _BUCKET_BITS, _DIMENSIONS), np.float32)
    weights = rng.normal(0, _DIMENSIONS**-0.5, (_DIMENSIONS, n_languages)).astype(
        np.float32
    )
    n_steps = (
        max(_MIN_STEPS, _EPOCHS * len(train_indices) // _BATCH)
        if n_languages > 1
        else 0
    )
    for step in range(n_steps):
        batch = rng.choice(train_indices, _BATCH)
        segment_length = _SEGMENT_LENGTHS[step % len(_SEGMENT_LENGTHS)]
        examples = windows[batch].reshape(_BATCH, -1, _MAX_SUBWORD_LENGTH)
        start = rng.integers(examples.shape[1] - segment_length + 1)
        buckets = np.hstack(
            _subword_buckets(examples[:, start : start + segment_length])
        )
        logit_scale = segment_length**0.5
        lr_decay = 1 - step / n_steps
        hidden = embeddings.take(buckets, axis=0).mean(axis=1)
        errors = _softmax(logit_scale * hidden @ weights)
        errors[np.arange(_BATCH), labels[batch]] -= 1
        embedding_update = (
            errors
            @ weights.T
            * (lr_decay * _EMBEDDING_RATE * logit_scale / segment_length)
        )
        weights -= hidden.T @ errors * (lr_decay * _SOFTMAX_RATE * logit_scale)
        flat_indices = buckets[:, :, None] * _DIMENSIONS + np.arange(_DIMENSIONS)
        np.subtract.at(
            embeddings.ravel(),
            flat_indices.ravel(),
            np.broadcast_to(embedding_update[:, None], flat_indices.shape).ravel(),
        )
    return embeddings, weights
