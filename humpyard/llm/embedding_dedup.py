"""Exact near-duplicate search over embeddings, prefiltered by tiled int8 matrix products.

Each unit vector u is quantized to int8 codes and a scale, with a known quantization error e(u). By
Cauchy-Schwarz, the dot product of two quantized vectors is within ``e(u) + e(v) + e(u) * e(v)`` of
their cosine similarity. Only pairs that can reach the threshold within that bound are recomputed in
double precision, so there are no false negatives or false positives.

Each pair of distinct vectors is compared in one tile, so the work is quadratic in the number of
vectors, but it is evenly distributed and memory per task is bounded. A tile returns one row per
matched vector, never one per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, first, monotonically_increasing_id

from humpyard.llm.components import assign_components, union_edges
from humpyard.operators.combine import join_null_safe, join_salted
from humpyard.scratch import Scratch

_INT8_MAX = 127
_ROWS_PER_STRIP = 256
_MAX_RECHECK_ELEMENTS = 2**20
# Allows for single-precision rounding error in the scales and cutoffs themselves.
_TOLERANCE = 1e-5


def cluster_embeddings(
    embeddings_df: DataFrame, threshold: float = 0.9, block_rows: int = 8192
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` into near-duplicate groups.

    Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Two rows match
    if their cosine similarity is at least ``threshold``. ``n_links`` counts the other rows matched
    directly, ``component_id`` is the smallest id in the connected component, and ``kept`` flags the
    row with that id.

    Vectors that are null, empty or zero, or contain a null or non-finite value, never match, and
    neither do vectors of different dimensions. Duplicate rows match each other. A row with a null
    id matches as usual, but is kept only if no row in its component has an id. Other columns are
    ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    scratch = Scratch(embeddings_df.sparkSession)
    is_valid = "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
    hashed_df = embeddings_df.selectExpr(
        "vec_id",
        "embedding",
        f"if({is_valid}, unhex(sha2(string(embedding), 256)), NULL) AS digest",
    )
    distinct_df = scratch.keep(
        hashed_df.groupBy("digest")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
        .withColumn("node", monotonically_increasing_id())
        .filter("digest IS NOT NULL")
    )
    matches_df = scratch.keep(_compare_tiles(distinct_df, threshold, block_rows))
    match_counts_df = matches_df.groupBy("node").agg(F.sum("linked").alias("linked"))
    components_df = assign_components(
        distinct_df.drop("embedding"), matches_df.select("node", "root")
    )
    components_df = join_null_safe(components_df, match_counts_df, ["node"], "linked")
    members_df = scratch.keep(hashed_df.drop("embedding"))
    columns = ("copies", "linked", "component_id")
    return (
        join_salted(members_df, components_df, ["digest"], *columns, spread_by="vec_id")
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(linked, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .selectExpr("*", "vec_id <=> component_id AS kept")
    )


def _compare_tiles(
    distinct_df: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Return the match count (``linked``) and local ``root`` of each matched ``node``, per tile."""
    num_blocks = distinct_df.count() // block_rows + 1

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, threshold)

    return (
        distinct_df.selectExpr(
            "node",
            "copies",
            "embedding",
            f"pmod(xxhash64(digest), {num_blocks}) AS block",
        )
        .selectExpr("*", f"explode(sequence(0L, {num_blocks - 1}L)) AS facing")
        .selectExpr(
            "*",
            "least(block, facing) AS low",
            "greatest(block, facing) AS high",
            "size(embedding) AS width",
        )
        .groupBy("low", "high", "width")
        .applyInArrow(compare, "node long, linked long, root long")
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("block")
    nodes = tile["node"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    vectors = (
        pc.list_flatten(tile["embedding"])
        .to_numpy()
        .reshape(len(tile), -1)
        .astype(float)
    )
    # Scaling by a power of two is exact and prevents overflow and underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    high_block_start = int(
        np.searchsorted(tile["block"].to_numpy(), tile["high"][0].as_py())
    )
    num_rows = len(tile) if tile["low"][0] == tile["high"][0] else high_block_start

    match_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    unit_vectors = vectors / np.sqrt(squared_norms)[:, None]
    for left, right in find_candidate_pairs(
        unit_vectors, num_rows, high_block_start, threshold
    ):
        dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
        is_match = (
            dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
            >= threshold
        )
        left, right = left[is_match], right[is_match]
        np.add.at(match_counts, left, copy_counts[right])
        np.add.at(match_counts, right, copy_counts[left])
        union_edges(roots, left, right)
    return pa.table(
        {"node": nodes, "linked": match_counts, "root": nodes[roots]}
    ).filter(match_counts > 0)


def find_candidate_pairs(
    unit_vectors: np.ndarray, num_rows: int, first_column: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs i < j, with i < ``num_rows`` and j >= ``first_column``, that pass the int8 filter."""
    scales = np.abs(unit_vectors).max(axis=1) / _INT8_MAX
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    # NumPy has no fast integer matrix multiplication, but floats represent sums of this size exactly.
    codes = codes.astype(
        np.float32 if unit_vectors.shape[1] * _INT8_MAX**2 < 2**24 else float
    )
    cutoffs = (threshold - _TOLERANCE - errors - errors.max() * (1 + errors)) / scales
    cutoffs = cutoffs.astype(codes.dtype)
    column_scales = scales.astype(codes.dtype)
    batch_size = max(1, _MAX_RECHECK_ELEMENTS // unit_vectors.shape[1])
    for row_start in range(0, num_rows, _ROWS_PER_STRIP):
        strip = slice(row_start, min(row_start + _ROWS_PER_STRIP, num_rows))
        column_start = max(first_column, row_start)
        dot_products = codes[strip] @ codes[column_start:].T
        dot_products *= column_scales[column_start:]
        hits = np.flatnonzero(dot_products >= cutoffs[strip, None])
        for start in range(0, len(hits), batch_size):
            batch = hits[start : start + batch_size]
            left = row_start + batch // dot_products.shape[1]
            right = column_start + batch % dot_products.shape[1]
            error_bound = errors[left] + errors[right] * (1 + errors[left]) + _TOLERANCE
            is_candidate = (left < right) & (
                dot_products.flat[batch] * scales[left] + error_bound >= threshold
            )
            yield left[is_candidate], right[is_candidate]
