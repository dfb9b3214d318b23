"""Tests for graph-based similarity search against a brute-force all-pairs reference."""

import math

import numpy as np
import pytest

from cohortmill.llm import queries
from cohortmill.llm.vectors import Index, dedup, graph, link_vectors
from cohortmill.llm.vectors import audit as audit_module
from cohortmill.llm.vectors import shards as shards_module
from cohortmill.runtime import create_local_df
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import (
    reference_components,
    read_table_rows,
    with_clashing_columns,
)


def embeddings(spark, rows, element_type: str = "double"):
    return create_local_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>, label int"
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def expected_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = normalize_vectors(vectors)
    return (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )


@pytest.fixture(scope="module")
def cloud() -> np.ndarray:
    """Return random vectors, 400 noisy copies near the similarity threshold, exact duplicates and one dense cluster."""
    rng = np.random.default_rng(0)
    base_vectors = normalize_vectors(rng.normal(size=(900, 32)))
    noisy_copies = base_vectors[:400] + normalize_vectors(
        rng.normal(size=(400, 32))
    ) * rng.uniform(0.1, 0.24, (400, 1))
    dense_cluster = base_vectors[-1] + 0.05 * normalize_vectors(
        rng.normal(size=(450, 32))
    )
    return np.vstack([base_vectors, noisy_copies, base_vectors[:50], dense_cluster])


def test_split_shards_have_high_recall_and_no_false_positives(
    spark, cloud, as_if_large, monkeypatch
):
    monkeypatch.setattr(shards_module, "MAX_CENTROIDS", 12)
    monkeypatch.setattr(shards_module, "VECTORS_PER_BLOCK", 500)
    monkeypatch.setattr(audit_module, "VECTORS_PER_BLOCK", 60)
    embeddings_df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(cloud.tolist())]
    )
    linked_df = link_vectors(embeddings_df, index=Index(shard_size=200))
    _, n_links, component_ids, is_kept, recall = map(
        np.array, zip(*collect_sorted_rows(linked_df), strict=True)
    )

    adjacency = expected_adjacency_matrix(cloud, np.zeros(len(cloud)))
    degrees = adjacency.sum(axis=1)
    expected_components = reference_components(
        len(cloud), zip(*np.nonzero(adjacency), strict=True)
    )
    assert (n_links <= degrees).all()
    assert n_links[degrees < 10].sum() >= 0.95 * degrees[degrees < 10].sum() > 500
    assert (n_links[degrees >= 10] == 450).all()
    assert all(
        component_ids[vec_id] in members
        for vec_id, members in enumerate(expected_components)
    )
    assert (is_kept == (component_ids == np.arange(len(cloud)))).all()
    assert set(recall) == {n_links[::20].sum() / degrees[::20].sum()}


def test_recall_audit_detects_missed_links(spark, monkeypatch, caplog):
    monkeypatch.setattr(
        dedup,
        "deal_into_shards",
        lambda nodes_df, *_: nodes_df.withColumn("shard", nodes_df.node % 2),
    )
    embeddings_df = embeddings(
        spark,
        [
            (0, [1, 0], 0),
            (20, [1, 0], 0),
            (1, [1, 0.1], 0),
            (2, [1, -0.1], 0),
            (3, [1, 0.05], 0),
        ],
    )
    assert collect_sorted_rows(
        link_vectors(embeddings_df).filter("kept"), "vec_id", "n_links", "recall"
    ) == [(0, 2, 0.5), (1, 1, 0.5)]
    assert "only 50%" in caplog.text


def test_search_widens_until_recall_target_is_met(spark, caplog):
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(400, 16)))
    embeddings_df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    linked_df = link_vectors(
        embeddings_df, min_cosine=0.6, index=Index(shard_size=40), audit_every=1
    )
    _, n_links, recall = map(
        np.array,
        zip(
            *collect_sorted_rows(linked_df, "vec_id", "n_links", "recall"), strict=True
        ),
    )
    degrees = (vectors @ vectors.T >= 0.6).sum(axis=1) - 1
    assert "of the audited links" in caplog.text
    assert (n_links <= degrees).all()
    assert recall[0] == n_links.sum() / degrees.sum() >= 0.9


def test_exact_search_fallback_finds_all_links(spark, monkeypatch):
    monkeypatch.setattr(
        dedup,
        "_search_all",
        lambda *_: create_local_df(spark, [], "node long, n_links long, root long"),
    )
    vectors = normalize_vectors(np.random.default_rng(0).normal(size=(150, 8)))
    embeddings_df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    linked_df = link_vectors(embeddings_df, min_cosine=0.6, index=Index(shard_size=50))
    assert collect_sorted_rows(linked_df, "vec_id", "n_links") == list(
        enumerate((vectors @ vectors.T >= 0.6).sum(axis=1) - 1)
    )


def test_sharding_assigns_every_vector_and_bounds_shard_size(spark, cloud):
    rows = [(0, node_id, 1, vector) for node_id, vector in enumerate(cloud.tolist())]
    nodes_df = create_local_df(
        spark, rows, "space bigint, node bigint, copies bigint, embedding array<double>"
    )
    shard_ids, node_ids = np.array(
        collect_sorted_rows(
            shards_module.deal_into_shards(nodes_df, 200, radius=0.2), "shard", "node"
        )
    ).T
    assert set(node_ids) == set(range(len(cloud)))
    assert np.unique(shard_ids, return_counts=True)[1].max() < 250


def test_greedy_search_from_medoids_reaches_targets_on_sparse_graph(cloud):
    vectors = normalize_vectors(cloud[:900]).astype(np.float32)
    index = Index()
    adjacency = graph.build_graph(vectors, index, 0.98)
    query_ids = np.arange(200)
    visited_nodes = graph.greedy_search(
        vectors, adjacency, graph.find_medoids(vectors, 0.98), query_ids, index.beam
    )
    assert adjacency.shape == (900, index.degree)
    assert (visited_nodes == query_ids[:, None]).any(axis=1).mean() > 0.95
    assert (visited_nodes < 900).sum(axis=1).mean() < 50


def test_handles_threshold_boundaries_transitive_links_and_edge_case_rows(spark):
    def make_rotated_vector(cosine: float, steps: int = 1) -> list[float]:
        return [
            math.cos(steps * math.acos(cosine)),
            math.sin(steps * math.acos(cosine)),
        ]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [
        (5, [1.0, 0.0], 1),
        (3, make_rotated_vector(0.98 + 1e-12), 1),
        (9, make_rotated_vector(0.98 + 1e-12, 2), 1),
        (4, make_rotated_vector(0.98 - 1e-12, -1), 1),
    ]
    rows += [
        (10, [1e300, 0.0], 2),
        (11, [1e-300, 0.0], 2),
        (11, [1e-300, 0.0], 2),
        (11, None, 2),
        (12, [1.0], 2),
    ]
    rows += [(13, [1.0, 0.0], None), (14, [1.0, 0.0], None), (None, [1.0, 0.0], 1)]
    rows += [
        (vec_id, vector, 1)
        for vec_id, vector in enumerate(invalid_vectors * 2, start=20)
    ]
    assert collect_sorted_rows(
        link_vectors(with_clashing_columns(embeddings(spark, rows), "kept")).drop(
            "recall"
        )
    ) == [
        (None, 0, None, False),
        *[
            (3, 2, 3, True),
            (4, 0, 4, True),
            (5, 1, 3, False),
            (9, 1, 3, False),
            (10, 1, 10, True),
            (11, 1, 10, False),
        ],
        *[(vec_id, 0, vec_id, True) for vec_id in (12, 13, 14, *range(20, 32))],
    ]


def test_empty_input_returns_empty_result(spark):
    assert link_vectors(embeddings(spark, [], "float")).collect() == []


def test_sample_link_counts_match_brute_force(spark, data_dir):
    rows = sorted(
        read_table_rows(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    adjacency = expected_adjacency_matrix(
        np.array([row["embedding"] for row in rows]),
        np.array([row["label"] for row in rows]),
    )
    expected = [
        (row["vec_id"], degree, 1.0)
        for row, degree in zip(rows, adjacency.sum(axis=1), strict=True)
    ]
    assert (
        collect_sorted_rows(
            queries.similar_embeddings(spark, data_dir), "vec_id", "n_links", "recall"
        )
        == expected
    )
