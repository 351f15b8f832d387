import math
from collections import Counter

import numpy as np
import pytest

from reelsmith.llm import queries
from reelsmith.llm.embedding_dedup import find_embedding_duplicates
from reelsmith.llm.lattice import E8_ROOTS, LatticeHash, nearest_e8
from tests.llm.corpus import (
    min_component_ids,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import table, collect_sorted_tuples


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def run_link_embeddings(spark, rows, **options) -> list[tuple]:
    embeddings_df = table(
        spark, "vec_id bigint, embedding array<double>", list(rows)
    ).repartition(3)
    return collect_sorted_tuples(
        find_embedding_duplicates(
            with_conflicting_columns(embeddings_df, "n_links", "kept"), **options
        )
    )


def expected_rows_from_links(ids: list[int], adjacency: np.ndarray) -> list[tuple]:
    np.fill_diagonal(adjacency, False)
    component_ids = min_component_ids(ids, zip(*np.nonzero(adjacency)))
    return sorted(
        zip(ids, adjacency.sum(axis=1), component_ids, np.equal(ids, component_ids))
    )


def test_nearest_e8_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (5_000, 8))
    nearest = nearest_e8(points)
    assert (
        len(np.unique(E8_ROOTS, axis=0)) == 240
        and (np.sum(E8_ROOTS**2, axis=1) == 2).all()
    )
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        (nearest - nearest[:, :1]) % 1 == 0
    ).all()
    assert ((points - nearest) @ E8_ROOTS.T <= 1).all()


@pytest.mark.parametrize("n_vectors", [100, 50_000, 10**9])
def test_lsh_has_high_recall_at_threshold_and_few_random_collisions(n_vectors):
    rng = np.random.default_rng(1)
    lsh = LatticeHash.tuned(n_vectors, 0.9, 0.98, 3, 256, 0)
    vectors = normalize_rows(rng.normal(size=(2_000, 64)))
    neighbors = make_vectors_at_cosine(vectors, 0.9, rng)
    collided = np.zeros(2_000, bool)
    for table_index in range(lsh.n_tables):
        a = lsh.cells(vectors, table_index)
        b = lsh.cells(neighbors, table_index)
        collided |= ((a == b[:, :1]) | (b == a[:, :1])).any(axis=1)
        assert np.mean(a[1:, 0] == a[:-1, 0]) <= min(0.2, 2_000 / n_vectors)
    assert collided.mean() > 0.95


def test_counts_each_similar_candidate_pair_exactly_once(spark, as_if_large):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(150, 64)))
    neighbors = [
        make_vectors_at_cosine(base_vectors, cosine, rng)
        for cosine in (0.8999, 0.9001, 0.97)
    ]
    vectors = np.vstack(
        [
            base_vectors,
            *neighbors,
            make_vectors_at_cosine(base_vectors[[0] * 300], 0.95, rng),
            base_vectors[[1] * 400],
        ]
    )
    is_similar = vectors @ vectors.T >= 0.9
    collided = np.zeros((len(vectors),) * 2, bool)
    lsh = LatticeHash.tuned(900, 0.9, 0.98, 3, 256, 0)
    for table_index in range(lsh.n_tables):
        cells = lsh.cells(vectors, table_index)
        collided |= (cells[:, None, :] == cells[None, :, :1]).any(axis=2)
    actual = run_link_embeddings(
        spark, enumerate((vectors * 3).tolist()), vectors_per_part=40
    )
    assert actual == expected_rows_from_links(
        list(range(len(vectors))), is_similar & (collided | collided.T)
    )
    assert (collided | collided.T)[:900, :900][
        np.triu(is_similar[:900, :900], 1)
    ].mean() > 0.9


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    rows = [
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (None, [1e300, 0.0]),
        (12, [1e-300, 0.0]),
        (13, [1.0, 0.0, 0.0]),
    ]
    expected = [
        (10, 3, 10, True),
        (10, 3, 10, True),
        (None, 3, 10, False),
        (12, 3, 10, False),
        (13, 0, 13, True),
    ]
    expected += [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 14)]
    assert Counter(
        run_link_embeddings(
            spark, [*enumerate(invalid_vectors), *rows, (14, [-1.0, 0.0])]
        )
    ) == Counter(expected)
    assert run_link_embeddings(spark, []) == []


def test_sample_embeddings(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "embeddings")
    vectors = normalize_rows(np.array([row["embedding"] for row in rows]))
    expected = expected_rows_from_links(
        [row["vec_id"] for row in rows], vectors @ vectors.T >= 0.9
    )
    assert (
        collect_sorted_tuples(queries.embedding_duplicates(spark, sample_dir))
        == expected
    )
