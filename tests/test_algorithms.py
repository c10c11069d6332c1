"""Tests for the generic operators against brute-force references, using random data with hot keys and nulls."""

import itertools
import math
import random
from collections import Counter
from datetime import timedelta
from unittest.mock import patch

import numpy as np
import pytest

from rainfare.frames import create_local_df
from rainfare.operators import graph, sampling, stats
from rainfare.operators.asof import asof_join
from rainfare.operators.lookup import join_lookup
from rainfare.operators.ranking import with_exclusive_prefix_sum
from rainfare.schemas import BIGINT, INT, TEXT, TIMESTAMP_NTZ, build_schema
from tests.building import parse_naive_datetime, values
from tests.settings import temporary_settings


def test_asof_join_matches_latest_reading_within_tolerance(spark):
    rng = random.Random(1)
    start = parse_naive_datetime("2025-01-01")
    tolerance = timedelta(hours=3)
    reading_times = [
        start + timedelta(minutes=5 * rng.randrange(1_500)) for _ in range(80)
    ]
    readings = [
        (ts, f"r{i:03d}")
        for i, ts in enumerate([*reading_times, *[reading_times[0]] * 40, None])
    ]
    epsilon = timedelta(microseconds=1)
    offsets = (-epsilon, timedelta(0), tolerance / 2, tolerance, tolerance + epsilon)
    query_times = [ts + offset for ts in reading_times for offset in offsets]
    query_times += [query_times[5]] * 200 + [None]

    def find_expected_match(ts):
        candidates = [
            r for r in readings if ts and r[0] and ts - tolerance <= r[0] <= ts
        ]
        return (ts, *max(candidates, default=(None, None)))

    left_df = create_local_df(
        spark, [(ts,) for ts in query_times], build_schema(at=TIMESTAMP_NTZ)
    )
    readings_df = create_local_df(
        spark, readings, build_schema(taken=TIMESTAMP_NTZ, name=TEXT)
    )
    joined_df = asof_join(
        left_df, readings_df, "at", "taken", tolerance.seconds, tie_breaker="name"
    )
    assert Counter(values(joined_df)) == Counter(map(find_expected_match, query_times))


def test_asof_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(8_000, numPartitions=1).selectExpr(
        "TIMESTAMP_NTZ '2025-01-01 10:00' AS at"
    )
    readings_df = create_local_df(
        spark,
        [(parse_naive_datetime("2025-01-01 09:00"), "r")],
        build_schema(taken=TIMESTAMP_NTZ, name=TEXT),
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined_df = asof_join(
            duplicates_df, readings_df, "at", "taken", 3_600, tie_breaker="name"
        )
        rows_per_partition = Counter(values(joined_df, "spark_partition_id()", "name"))
    assert rows_per_partition.total() == 8_000 and {
        name for _, name in rows_per_partition
    } == {"r"}
    assert max(rows_per_partition.values()) < 8_000 / 3


def test_exact_quantiles_match_numpy_interpolation(spark):
    rng = random.Random(2)
    groups = {
        key: [rng.randrange(12) for _ in range(size)]
        for key, size in {1: 1, 2: 2, 3: 7, None: 500}.items()
    }
    df = create_local_df(
        spark,
        [(key, x) for key, xs in groups.items() for x in xs],
        build_schema(key=INT, x=INT),
    )
    probabilities = {"low": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "high": 1.0}
    actual = {
        key: rest
        for key, *rest in values(stats.exact_quantiles(df, ["key"], "x", probabilities))
    }
    assert actual == {
        key: pytest.approx([len(xs), *np.quantile(xs, list(probabilities.values()))])
        for key, xs in groups.items()
    }


def make_random_edges(num_nodes: int, max_edges: int) -> dict[tuple[int, int], int]:
    rng = random.Random(3)
    return {
        (rng.randrange(num_nodes - 3), rng.randrange(-1, num_nodes)): rng.randint(1, 4)
        for _ in range(max_edges)
    }


def test_pagerank_matches_power_iteration(spark):
    edges = make_random_edges(15, 40)
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.array(
        [[edges.get((source, target), 0) for target in nodes] for source in nodes],
        dtype=float,
    )
    weights[weights.sum(axis=1) == 0] = 1
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(7):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    edges_df = create_local_df(
        spark,
        [(*edge, weight) for edge, weight in edges.items()],
        build_schema(source=INT, target=INT, weight=BIGINT),
    )
    assert values(
        graph.pagerank(edges_df, 7, 0.85).orderBy("node"), "score"
    ) == pytest.approx(scores, rel=1e-12)


def test_shortest_paths_match_floyd_warshall(spark):
    edges = {
        edge: cost
        for edge, cost in make_random_edges(14, 45).items()
        if edge[0] != edge[1]
    }
    shortest = {edge: (cost, 1) for edge, cost in edges.items()}
    for via, source, target in itertools.product(range(-1, 14), repeat=3):
        if source != target and (source, via) in shortest and (via, target) in shortest:
            candidate = tuple(
                map(sum, zip(shortest[source, via], shortest[via, target], strict=True))
            )
            shortest[source, target] = min(
                shortest.get((source, target), candidate), candidate
            )
    edges_df = create_local_df(
        spark,
        [(*edge, cost) for edge, cost in edges.items()],
        build_schema(source=INT, target=INT, cost=BIGINT),
    )
    paths_df = graph.shortest_paths(edges_df)
    assert sorted(values(paths_df)) == sorted(
        (*pair, *path) for pair, path in shortest.items()
    )


def test_successor_components_handle_long_chains_and_cycles(spark):
    nodes = random.Random(4).sample(range(-50, 500), 161)
    chain = nodes[:70]
    cycle = nodes[70:107]
    star = nodes[107:160]
    singleton = nodes[160:]
    edges = [
        *zip(chain, [*chain[1:], chain[-2]], strict=True),
        *zip(cycle, [*cycle[1:], cycle[0]], strict=True),
        *((node, star[0]) for node in star),
        (singleton[0], singleton[0]),
    ]
    labelled_rows = values(
        graph.label_successor_components(
            create_local_df(spark, edges, build_schema(node=INT, successor=INT))
        )
    )
    components = {
        label: frozenset(
            node for node, _, node_label in labelled_rows if node_label == label
        )
        for _, _, label in labelled_rows
    }
    assert set(components.values()) == set(
        map(frozenset, (chain, cycle, star, singleton))
    )


def test_get_earliest_rows_breaks_ties_at_limit(spark):
    rng = random.Random(5)
    start = parse_naive_datetime("2025-01-01")
    rows = [
        (start + timedelta(minutes=30 * rng.randrange(9)), rng.randrange(3))
        for _ in range(200)
    ]
    df = create_local_df(
        spark, rows, build_schema(at=TIMESTAMP_NTZ, x=INT)
    ).repartition(4)
    for limit in (77, 200, 201):
        assert (
            values(sampling.get_earliest_rows(df, "at", limit)) == sorted(rows)[:limit]
        )


def test_stratified_sample_is_exact_unbiased_and_deterministic(spark):
    """Stratum 0 is large and a third of its rows are identical; the other strata have 1, 100 and 101 rows."""
    large_df = spark.range(300_000).selectExpr(
        "0L AS stratum", "if(id % 3 = 0, NULL, id) AS x"
    )
    small_df = spark.range(202).selectExpr(
        "CASE WHEN id < 1 THEN 1 WHEN id < 101 THEN 2 ELSE 3 END", "id"
    )
    df = large_df.union(small_df)
    sampled_rows = values(
        sampling.stratified_sample(df, "stratum", one_in=100, seed=42)
    )
    assert Counter(stratum for stratum, _, _ in sampled_rows) == {
        0: 3_000,
        1: 1,
        2: 1,
        3: 2,
    }
    assert sum(weight for _, _, weight in sampled_rows) == pytest.approx(300_202)
    non_null_values = [
        x for stratum, x, _ in sampled_rows if stratum == 0 and x is not None
    ]
    assert (
        len(non_null_values)
        == len(set(non_null_values))
        == pytest.approx(2_000, abs=4 * math.sqrt(3_000 * 2 / 9))
    )
    assert np.mean(non_null_values) == pytest.approx(
        150_000, abs=4 * 300_000 / math.sqrt(12 * 2_000)
    )

    with patch.object(sampling, "_COPIES_PER_CHUNK", 7_000):
        assert Counter(
            values(sampling.stratified_sample(df.repartition(3), "stratum", 100, 42))
        ) == Counter(sampled_rows)
    assert Counter(
        values(sampling.stratified_sample(df, "stratum", 100, seed=43))
    ) != Counter(sampled_rows)


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, -1], ids=["broadcast", "salted"]
)
def test_lookup_join_preserves_all_rows_of_hot_key(spark, max_broadcast_bytes):
    skewed_df = spark.range(90).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(0, 90, 2).selectExpr("id AS key", "-id AS value")
    with patch("rainfare.sources.scratch.MAX_BROADCAST_BYTES", max_broadcast_bytes):
        assert Counter(
            values(join_lookup(skewed_df, lookup_df, "key", "id"))
        ) == Counter(values(skewed_df.join(lookup_df, "key", "left")))


def test_prefix_sum_spans_range_partitions_and_resets_per_group(spark):
    df = (
        spark.range(300)
        .selectExpr("if(id < 250, 'hot', 'cold') AS kind", "id")
        .repartition(5)
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        prefix_sums = dict(
            values(
                with_exclusive_prefix_sum(df, "before", "id", ["id"], groups=["kind"]),
                "id",
                "before",
            )
        )
    assert prefix_sums == {i: sum(range(0 if i < 250 else 250, i)) for i in range(300)}
