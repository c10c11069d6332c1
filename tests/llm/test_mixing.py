"""Tests for temperature-based mixing: source weights meet the target, and sampling follows the weights."""

import random
from collections import Counter

import numpy as np
import pytest

from rainfare.llm import queries
from rainfare.llm.mixing import MixTarget, plan_mixture
from tests.building import values
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)

MAX_DOCUMENT_LENGTH = 30


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(1)
    sources = ["web"] * 900 + ["books"] * 150 + [None] * 50
    return [
        (
            doc_id,
            make_random_text(doc_id, rng.randrange(MAX_DOCUMENT_LENGTH)),
            "en",
            source,
        )
        for doc_id, source in enumerate(sources)
    ]


@pytest.fixture(scope="module")
def tokens(rows) -> Counter:
    return sum(
        (Counter({source: len(text.split()) + 1}) for _, text, _, source in rows),
        Counter(),
    )


def entropy(weights) -> float:
    probabilities = np.array(list(weights)) / sum(weights)
    return -(probabilities * np.log2(probabilities)).sum()


def test_weights_meet_target_entropy_and_draws_fill_token_budgets(
    spark, rows, tokens, as_if_large
):
    mixture = plan_mixture(
        documents(spark, rows), MixTarget(entropy_bits=1.3), block_tokens=300
    )
    raw_weights = {source: count**mixture.exponent for source, count in tokens.items()}
    weights, budgets = (
        dict(values(mixture.sources, "source", name)) for name in ("weight", "budget")
    )
    assert weights == pytest.approx(
        {
            source: value / sum(raw_weights.values())
            for source, value in raw_weights.items()
        }
    )
    assert 1.3 <= entropy(weights.values()) < 1.30001
    assert sum(budgets.values()) == pytest.approx(tokens.total(), abs=2)

    draws_pdf = mixture.draws().toArrow().to_pandas().fillna({"source": ""})
    for source, budget in budgets.items():
        source_pdf = draws_pdf[draws_pdf["source"] == (source or "")]
        assert budget - MAX_DOCUMENT_LENGTH <= source_pdf["n_tokens"].sum() <= budget
        assert not source_pdf.duplicated(["doc_id", "epoch"]).any()
        assert (
            source_pdf.groupby("epoch")["n_tokens"].sum().iloc[:-1] == tokens[source]
        ).all()
        assert source_pdf["n_tokens"][
            source_pdf["position"] < 0.5
        ].sum() == pytest.approx(budget / 2, rel=0.1)
    blocks_by_epoch = (
        draws_pdf[draws_pdf["source"] == ""]
        .sort_values("position")
        .groupby("epoch")["block"]
        .unique()
        .map(list)
    )
    assert blocks_by_epoch[0] != blocks_by_epoch[1] and sorted(
        blocks_by_epoch[0]
    ) == sorted(blocks_by_epoch[1])


def test_max_repeats_takes_precedence_over_target_entropy(spark, rows, tokens):
    mixture = plan_mixture(
        documents(spark, rows), MixTarget(evening=1, max_repeats=2, token_budget=20_000)
    )
    assert 0 < mixture.exponent < 1
    assert dict(values(mixture.sources, "source", "budget"))[None] == 2 * tokens[None]
    assert max(Counter(values(mixture.documents(), "doc_id")).values()) == 2
    with pytest.raises(ValueError, match="times the corpus"):
        plan_mixture(
            documents(spark, rows),
            MixTarget(max_repeats=2, token_budget=3 * tokens.total()),
        )


def test_mixture_depends_on_seed_but_not_row_order_or_partitioning(spark, rows):
    def count_draws(df, seed=0) -> Counter:
        return Counter(
            values(plan_mixture(df, block_tokens=500, seed=seed).documents(), "doc_id")
        )

    assert (
        count_draws(documents(spark, rows[::-1]).repartition(5))
        == count_draws(documents(spark, rows))
        != count_draws(documents(spark, rows), seed=1)
    )


def test_preserves_edge_case_rows_when_target_entropy_is_already_met(spark):
    edge_case_rows = [
        (doc_id, text, None, ["a", None][doc_id % 2])
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    input_df = with_conflicting_columns(
        documents(
            spark,
            [*edge_case_rows, *edge_case_rows, (None, make_random_text(1, 100_000))],
        )
    )
    mixture = plan_mixture(input_df, MixTarget(entropy_bits=0))
    assert mixture.exponent == 1 and mixture.documents().columns == input_df.columns
    assert Counter(values(mixture.documents())) == Counter(values(input_df))


def test_empty_input_returns_empty_mixture(spark):
    mixture = plan_mixture(documents(spark, []))
    assert (
        values(mixture.sources)
        == values(mixture.draws())
        == values(mixture.documents())
        == []
    )


def test_query_increases_source_entropy_on_sample_data(spark, sample_dir):
    original_totals_df = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .groupBy("source")
        .sum("n_chars")
    )
    mixed_totals_df = (
        queries.source_mixture(spark, sample_dir).groupBy("source").sum("n_tokens")
    )
    assert entropy(dict(values(mixed_totals_df)).values()) > entropy(
        dict(values(original_totals_df)).values()
    )
