"""Tests for SimHash duplicate groups against a brute-force all-pairs reference."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from rainfare.frames import create_local_df
from rainfare.llm import queries, simhash
from rainfare.llm.components import find_component_roots
from rainfare.schemas import BIGINT, build_schema
from tests.building import values
from tests.failing import fail_first_task_attempt
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    reference_connected_components,
    make_random_text,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_duplicate_groups(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    pairs = combinations(fingerprints.items(), 2)
    edges = (
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def make_random_bitmask(rng: random.Random, num_set_bits: int) -> int:
    return sum(1 << bit for bit in rng.sample(range(64), num_set_bits))


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    groups = reference_duplicate_groups(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", groups[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    assert sorted(values(queries.simhash_duplicates(spark, sample_dir))) == sorted(
        expected
    )


@pytest.mark.parametrize("distance", [0, 1, 4, 6])
def test_pairs_within_distance_share_key_and_pass_chain_filter(distance):
    ring = simhash.Pigeonring(distance)
    rng = random.Random(distance)
    differences = np.array(
        [
            make_random_bitmask(rng, rng.randint(distance // 2, distance))
            for _ in range(3000)
        ],
        np.uint64,
    )
    for length in range(1, ring.segments + 1):
        matched = set()
        for start, mask in ring.key_masks(length):
            candidates = np.flatnonzero(differences & np.uint64(mask) == 0)
            matched.update(
                candidates[
                    ring.near(differences[candidates], np.full(len(candidates), start))
                ]
            )
        assert len(matched) == len(differences)


def test_chain_over_threshold_is_pruned_even_for_pair_within_distance():
    two_bits_in_second_segment = np.full(2, 0b11 << 14, np.uint64)
    assert simhash.Pigeonring(4).near(
        two_bits_in_second_segment, np.array([0, 2])
    ).tolist() == [1]


def test_key_length_grows_with_corpus_size():
    assert [
        simhash.Pigeonring(4).keyed_length(10**power) for power in (3, 7, 9, 11)
    ] == [1, 2, 3, 4]


@pytest.mark.parametrize(("keyed_length", "slice_rows"), [(1, 10), (3, 2048)])
def test_skewed_buckets_and_long_keys_preserve_connectivity(
    spark, keyed_length, slice_rows, as_if_large
):
    rng = random.Random(1)
    fingerprints = {
        make_random_bitmask(rng, rng.randint(2, 7)) - 2**63 for _ in range(300)
    }
    nodes_df = create_local_df(spark, zip(fingerprints), build_schema(node=BIGINT))
    edges = values(
        simhash.find_fingerprint_edges(nodes_df, 4, keyed_length, slice_rows)
    )
    expected = reference_duplicate_groups({node: node for node in fingerprints})
    assert reference_connected_components(fingerprints, edges) == expected and 1 < len(
        set(expected.values())
    ) < len(fingerprints)


def test_connected_components_converge_on_chains_stars_and_duplicate_edges(
    spark, as_if_large
):
    nodes = random.Random(2).sample(range(-999, 999), 200)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[100:] * 2),
    ]
    roots = dict(
        values(
            find_component_roots(
                create_local_df(spark, edges, build_schema(node=BIGINT, root=BIGINT))
            )
        )
    )
    assert {
        node: roots.get(node, node) for node in nodes
    } == reference_connected_components(nodes, edges)


def test_assigns_fingerprint_and_group_to_edge_case_rows(spark):
    long_text = make_random_text(3, 70_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text + " more"),
        (22, "A"),
        (22, "A"),
        (None, "a"),
        (None, "alone"),
    ]
    groups = reference_duplicate_groups(
        {doc_id: reference_fingerprint(text) for doc_id, text in rows[:-2]}
    )
    expected = [
        (doc_id, reference_fingerprint(text), groups.get(doc_id))
        for doc_id, text in rows
    ]
    expected[-2] = (*expected[-2][:2], 3)
    actual = values(
        simhash.near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
    )
    assert Counter(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ) == Counter(expected)
    assert (groups[2], groups[21], groups[22]) == (0, 20, 3)


def test_deduplication_keeps_one_row_per_group_despite_task_retries(spark):
    text = make_random_text(4, 3000)
    rows = [
        (5, text),
        (3, text.upper()),
        (9, text + " end"),
        (None, text),
        *[(7, "again")] * 30,
        (7, "same id"),
    ]
    input_df = with_conflicting_columns(
        documents(
            spark, [*rows, (None, "no id"), (None, "no id"), (11, None), (12, " ")]
        )
    )
    deduplicated_df = simhash.drop_near_duplicates(
        fail_first_task_attempt(input_df.drop("a.b").coalesce(2))
    )
    expected = [
        (3, text.upper()),
        (7, "again"),
        (7, "same id"),
        (None, "no id"),
        (11, None),
    ]
    assert deduplicated_df.columns == input_df.columns[:-1] and Counter(
        values(deduplicated_df, "doc_id", "text")
    ) == Counter(expected)


def test_deduplication_does_not_shuffle_text(spark, as_if_large, capsys):
    simhash.drop_near_duplicates(documents(spark, enumerate(EDGE_CASE_TEXTS))).explain(
        "formatted"
    )
    assert "Exchange" not in capsys.readouterr().out


def test_empty_input_returns_no_rows(spark):
    assert (
        values(
            simhash.drop_near_duplicates(with_conflicting_columns(documents(spark, [])))
        )
        == []
    )
