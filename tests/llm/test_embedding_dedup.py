"""Test embedding deduplication against a double-precision, all-pairs reference implementation."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from humpyard.llm import queries
from humpyard.llm.embedding_dedup import cluster_embeddings, find_candidate_pairs
from tests.helpers import values
from tests.llm.corpus import reference_connected_components, table


def make_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def normalize_rows(matrix):
    with np.errstate(invalid="ignore"):
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_dedup(matrix):
    is_similar = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.9) & ~np.eye(
        len(matrix), dtype=bool
    )
    components = reference_connected_components(
        {i: np.flatnonzero(row).tolist() for i, row in enumerate(is_similar)}
    )
    return [
        (i, int(row.sum()), components[i], components[i] == i)
        for i, row in enumerate(is_similar)
    ]


@pytest.fixture
def borderline():
    """Return clusters with cosine similarities near the threshold; a third are exact duplicates."""
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(12, 48)).repeat(50, axis=0) + 0.36 * rng.normal(
        size=(600, 48)
    )
    return np.vstack([matrix, matrix[[7] * 300]])


@pytest.mark.parametrize("block_rows", [150, 10_000])
def test_neighbor_counts_and_clusters_are_exact_for_any_block_size(
    spark, borderline, block_rows
):
    result_df = cluster_embeddings(
        make_vectors_df(spark, enumerate(borderline.tolist())), block_rows=block_rows
    )
    assert values(result_df, *result_df.columns) == brute_force_dedup(borderline)


def test_candidate_pairs_have_full_recall_and_few_false_positives(borderline):
    matrix = normalize_rows(borderline[:600])
    similarities = np.triu(matrix @ matrix.T, 1)
    candidates = {
        pair
        for chunk in find_candidate_pairs(matrix, 600, 0, 0.9)
        for pair in zip(*chunk)
    }
    assert (
        set(zip(*np.nonzero(similarities >= 0.9)))
        <= candidates
        <= set(zip(*np.nonzero(similarities >= 0.87)))
    )


def test_handles_edge_case_vectors_and_empty_input(spark):
    invalid_vectors = 2 * [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (None, [1e-300, 0.0]),
        (21, [1.0, 0.0, 0.0]),
    ]
    result_df = cluster_embeddings(
        make_vectors_df(spark, [*rows, *2 * [(22, [0.0, 1.0])]])
    )
    assert values(result_df, *result_df.columns) == [
        *((i, 0, i, True) for i in range(len(invalid_vectors))),
        *[(20, 1, 20, True), (21, 0, 21, True), (22, 1, 22, True), (22, 1, 22, True)],
        (None, 1, 20, False),
    ]
    assert cluster_embeddings(make_vectors_df(spark, [])).isEmpty()


def test_matches_brute_force_on_dataset(spark, data_dir):
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")[
        "embedding"
    ]
    dim = max(len(vector or ()) for vector in embeddings.to_pylist())
    matrix = np.array([vector or [0] * dim for vector in embeddings.to_pylist()], float)
    result_df = queries.embedding_duplicates(spark, data_dir)
    assert values(result_df, *result_df.columns) == brute_force_dedup(matrix)
