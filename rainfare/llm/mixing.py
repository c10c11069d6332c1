"""Mix sources to target weights using temperature sampling.

A source's weight is its token share raised to an exponent between 0 and 1, then normalised. An exponent of 1 keeps
the natural distribution and 0 gives uniform weights. Bisection finds the largest exponent whose weights reach the
target entropy, subject to no source exceeding the repeat limit.

Each source's documents are then hashed into blocks. Every epoch reads the blocks in a new pseudo-random order until
the source's token budget is exhausted; the last block is truncated at a document boundary. A budget is thus never
exceeded and falls short by less than one document, and no document repeats until its whole source has been sampled.

Only DataFrame operations are used, and no task processes an entire source.

Edge cases: a document's token count is its word count plus one end token, so a null or empty text counts as 1. Null
is a valid source. Rows with the same `doc_id`, `text` and `source` are sampled together. Empty input gives empty
results. Other columns are passed through unchanged, regardless of their names. Results don't depend on file layout.
"""

import math
from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    xxhash64,
)

from rainfare.operators.lookup import join_lookup
from rainfare.operators.ranking import with_exclusive_prefix_sum
from rainfare.sources.scratch import broadcast_if_small, materialize

BLOCK_TOKENS = 1 << 15

# A single pass over the sources evaluates every midpoint reachable in this many bisection steps.
_BISECTIONS_PER_PASS = 7
_PASSES = 3


@dataclass(frozen=True)
class MixTarget:
    """Targets and constraints for a mixture.

    - `entropy_bits` is the minimum entropy of the weights. If unset, `evening` interpolates the target between the
      entropy of the natural distribution and that of uniform weights, which works for any number of sources.
    - `max_repeats` caps the number of epochs per source, and takes precedence over the entropy target.
    - `token_budget` is the size of the mixture, and defaults to the size of the corpus.
    """

    entropy_bits: float | None = None
    evening: float = 0.75
    max_repeats: float = 4.0
    token_budget: int | None = None


@dataclass(frozen=True)
class Mixture:
    """A sampling plan. `sources` lists each `source` with its `source_tokens`, `weight` and `budget`."""

    exponent: float
    sources: DataFrame
    _documents: DataFrame
    _sizes: DataFrame
    _turns: DataFrame

    def draws(self) -> DataFrame:
        """Return one row per sampled document and epoch, without the text.

        Columns include `doc_id`, `source`, `n_tokens`, the zero-based `epoch`, the `block`, and the block's `position`
        from 0 to 1. Ordering by position interleaves the sources according to their weights.
        """
        sampled = self._drawn(self._sizes)
        return sampled.select(
            "doc_id",
            "stratum.source",
            "n_tokens",
            "epoch",
            "block",
            "position",
            "weight",
        )

    def documents(self) -> DataFrame:
        """Return the input rows, each repeated as many times as it is sampled."""
        return self._drawn(self._documents).select("document.*")

    def _drawn(self, df: DataFrame) -> DataFrame:
        return df.join(self._turns, ["stratum", "block"]).filter(
            "last_key IS NULL OR key <= last_key"
        )


def plan_mixture(
    documents: DataFrame,
    target: MixTarget = MixTarget(),
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> Mixture:
    """Compute source weights and plan which documents to sample. `block_tokens` is the largest source's block size."""
    # Wrap the source in a struct to make the join key null-safe.
    keys = [
        struct("source").alias("stratum"),
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
    ]
    doc_sizes = materialize(
        documents.select("doc_id", *keys, token_count("text").alias("n_tokens"))
    )
    totals = materialize(
        doc_sizes.groupBy("stratum").agg(F.sum("n_tokens").alias("source_tokens"))
    )
    corpus_stats = totals.agg(
        count("*"), F.sum("source_tokens"), F.max("source_tokens")
    ).first()
    n_sources, corpus_tokens, max_source_tokens = (value or 0 for value in corpus_stats)
    budget = corpus_tokens if target.token_budget is None else target.token_budget
    exponent, scale = (
        _solve_exponent(totals, n_sources, budget, target) if n_sources else (1.0, 1.0)
    )

    weight = F.pow("source_tokens", lit(exponent)) / scale
    source_budget = least(
        F.round(weight * budget), floor(col("source_tokens") * target.max_repeats)
    )
    sources = totals.withColumns(
        {"weight": weight, "budget": source_budget.cast("long")}
    )
    block = pmod(col("key"), lit(max(1, math.ceil(max_source_tokens / block_tokens))))
    doc_sizes = doc_sizes.withColumn("block", block)
    return Mixture(
        exponent,
        sources.select("stratum.source", "source_tokens", "weight", "budget"),
        documents.select(struct("*").alias("document"), *keys).withColumn(
            "block", block
        ),
        doc_sizes,
        broadcast_if_small(_turns(doc_sizes, sources, seed)),
    )


def token_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, plus one end-of-document token."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long") + 1


def _solve_exponent(
    totals: DataFrame, n_sources: int, budget: int, target: MixTarget
) -> tuple[float, float]:
    """Return the exponent and its normalising constant. Entropy and repeats both decrease as the exponent grows."""
    mixes = _measure(totals, 0.0, 1.0, budget)
    natural, target_entropy = mixes[-1], target.entropy_bits
    if target_entropy is None:
        target_entropy = natural.entropy + target.evening * (
            math.log2(n_sources) - natural.entropy
        )

    def exceeds_max_repeats(mix: Row) -> bool:
        return mix.repeats > target.max_repeats * (1 + 1e-12)

    def is_exponent_too_high(mix: Row) -> bool:
        return mix.entropy < target_entropy - 1e-12 and not exceeds_max_repeats(mix)

    if exceeds_max_repeats(natural):
        raise ValueError(
            f"{budget} tokens are {natural.repeats:.3g} times the corpus, more than {target.max_repeats}"
        )
    if not is_exponent_too_high(natural):
        return natural.exponent, natural.scale
    for passes_left in reversed(range(_PASSES)):
        upper_idx = bisect_left(
            mixes, True, lo=1, hi=len(mixes) - 1, key=is_exponent_too_high
        )
        low, high = mixes[upper_idx - 1], mixes[upper_idx]
        if passes_left:
            mixes = _measure(totals, low.exponent, high.exponent, budget)
    best = high if exceeds_max_repeats(low) else low
    return best.exponent, best.scale


def _measure(totals: DataFrame, low: float, high: float, budget: int) -> list[Row]:
    """Compute the entropy and maximum repeats at evenly spaced exponents from `low` to `high`, inclusive."""
    steps = 2**_BISECTIONS_PER_PASS
    exponents = transform(
        sequence(lit(0), lit(steps)), lambda step: low + step * ((high - low) / steps)
    )
    raw_weight = F.pow("source_tokens", "exponent")
    scale = F.sum(raw_weight)
    mixes = (
        totals.select("source_tokens", explode(exponents).alias("exponent"))
        .groupBy("exponent")
        .agg(
            scale.alias("scale"),
            (log2(scale) - F.sum(raw_weight * log2(raw_weight)) / scale).alias(
                "entropy"
            ),
            (F.max(raw_weight / col("source_tokens")) * budget / scale).alias(
                "repeats"
            ),
        )
    )
    return sorted(mixes.collect())


def _turns(doc_sizes: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Build the read schedule, with one row per block and epoch. A source's last block ends at its `last_key`."""
    blocks = doc_sizes.groupBy("stratum", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    budgeted = join_lookup(blocks, sources, "stratum", spread_by="block").filter(
        "budget > 0"
    )
    epochs = sequence(
        lit(0), ceil(col("budget") / col("source_tokens")).cast("int") - 1
    )
    permuted = budgeted.withColumn("epoch", explode(epochs)).withColumn(
        "order", xxhash64(lit(seed), "stratum", "epoch", "block")
    )
    cumulative = with_exclusive_prefix_sum(
        permuted,
        "spent",
        "block_tokens",
        ["epoch", "order", "block"],
        groups=["stratum"],
    )
    quota = least("block_tokens", col("budget") - col("spent"))
    position = (col("spent") + quota / 2) / col("budget")
    schedule = materialize(
        cumulative.filter("spent < budget").withColumns(
            {"allowance": quota, "position": position}
        )
    )

    full_blocks = schedule.filter("allowance = block_tokens").withColumn(
        "last_key", lit(None).cast("long")
    )
    partial_blocks = schedule.filter("allowance < block_tokens")
    all_blocks = full_blocks.unionByName(
        partial_blocks.join(_find_cutoff_keys(doc_sizes, partial_blocks), "stratum")
    )
    return all_blocks.select(
        "stratum", "block", "epoch", "position", "weight", "last_key"
    )


def _find_cutoff_keys(doc_sizes: DataFrame, partial_blocks: DataFrame) -> DataFrame:
    """Return the last document key within budget in each source's partial block. Omit sources where none fits."""
    docs = doc_sizes.join(
        broadcast_if_small(partial_blocks.select("stratum", "block", "allowance")),
        ["stratum", "block"],
    )
    key_totals = docs.groupBy("stratum", "allowance", "key").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    cumulative = key_totals.withColumn(
        "reached", F.sum("n_tokens").over(Window.partitionBy("stratum").orderBy("key"))
    )
    return (
        cumulative.filter("reached <= allowance")
        .groupBy("stratum")
        .agg(F.max("key").alias("last_key"))
    )
