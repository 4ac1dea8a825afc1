"""Detect near-duplicate documents with SimHash, joining on the anchor points of a covering code.

The join follows Afrati et al., "Fuzzy Joins Using MapReduce" (2012). The anchors are the codewords
of a Hamming code over the low bits of a fingerprint. That code has covering radius 1: in those
bits, a fingerprint is within distance 1 of exactly one anchor, its *home* anchor. A neighbour at
distance d is then within 1 + d of the same anchor, so replicating each fingerprint to the anchors
within 1 + d finds every pair.
"""

from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, expr
from xxhash import xxh64_intdigest

from humpyard.llm.components import assign_components
from humpyard.llm.rows import row_key, unique_column_name
from humpyard.operators.combine import join_salted
from humpyard.scratch import Scratch

_SEED = 42
_COVERING_RADIUS = 1
_MAX_FLIP_PATTERNS = 1_000_000


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. A null or blank text has the fingerprint 0.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(fingerprints, pa.int64())

    return simhash_udf(text.cast("binary"))


def cluster_by_simhash(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. Rows with a null id are
    linked like any other; ``component_id`` is null only if every id in the component is null.
    Other columns are ignored.
    """
    fingerprints_df, components_df = _fingerprint_and_cluster(
        docs, shingle_words, max_distance
    )
    fingerprints_df = fingerprints_df.select("doc_id", "node")
    clustered_df = join_salted(
        fingerprints_df, components_df, ["node"], "component_id", spread_by="doc_id"
    )
    return clustered_df.withColumnRenamed("node", "fingerprint")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row, with all its columns, from each cluster found by ``cluster_by_simhash``.

    The row with the smallest id is kept, with null ids sorted last. Rows with the same id and text
    are deduplicated. Null and blank texts belong to the same cluster.
    """
    _, components_df = _fingerprint_and_cluster(docs, shingle_words, max_distance)
    key_col = unique_column_name(docs, "row_key")
    representatives_df = components_df.groupBy("root").agg(
        F.min("first_row").getField("row_key").alias(key_col)
    )
    deduplicated_df = docs.withColumn(key_col, row_key()).dropDuplicates([key_col])
    return deduplicated_df.join(representatives_df, key_col, "left_semi").drop(key_col)


def find_near_duplicate_pairs(
    fingerprints_df: DataFrame, max_distance: int = 2, parity_bits: int = 5
) -> DataFrame:
    """Return each pair of distinct longs within Hamming distance ``max_distance`` exactly once.

    The code spans ``2**parity_bits - 1`` bits. The default has 67 million anchors, of which 156 are
    in range of a fingerprint at distance 2. A pair only needs to be compared at the larger of its
    two home anchors, so fingerprints are not replicated to anchors smaller than their own. Six
    parity bits quadruple the replication but limit every anchor to 128 home fingerprints,
    regardless of corpus size.
    """
    flips_df = broadcast(
        _build_flip_patterns(fingerprints_df.sparkSession, parity_bits, max_distance)
    )
    word_sql = f"(one & {2 ** (2**parity_bits - 1) - 1}L)"
    coded_df = fingerprints_df.toDF("one").selectExpr(
        "one", f"{word_sql} AS word", f"{_syndrome_sql(parity_bits)} AS syndrome"
    )
    coded_df = coded_df.selectExpr(
        "*", "word ^ if(syndrome = 0, 0, shiftleft(1L, syndrome - 1)) AS home"
    )
    probe_df = (
        coded_df.join(flips_df, "syndrome")
        .filter("word ^ flip >= home")
        .selectExpr("word ^ flip AS anchor", "one")
    )
    build_df = coded_df.selectExpr("home AS anchor", "one AS other").hint(
        "shuffle_hash"
    )
    is_home_anchor = f"bit_count({word_sql} ^ anchor) <= {_COVERING_RADIUS}"
    return (
        probe_df.join(build_df, "anchor")
        .filter(
            f"bit_count(one ^ other) <= {max_distance} AND (one < other OR NOT {is_home_anchor})"
        )
        .select("one", "other")
    )


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the unsigned hash of each shingle of UTF-8 text, including duplicates."""
    words = text.lower().split()
    shifted = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )


def _fingerprint_and_cluster(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted rows and the component of each distinct fingerprint (``node``)."""
    scratch = Scratch(docs.sparkSession)
    node = simhash(col("text"), shingle_words).alias("node")
    fingerprints_df = scratch.keep(
        docs.select("doc_id", row_key().alias("row_key"), node)
    )
    nodes_df = scratch.keep(
        fingerprints_df.groupBy("node").agg(
            expr("min(doc_id) AS first_id"),
            expr(
                "min(struct(doc_id IS NULL AS nameless, doc_id, row_key)) AS first_row"
            ),
        )
    )
    return fingerprints_df, assign_components(
        nodes_df, find_near_duplicate_pairs(nodes_df.select("node"), max_distance)
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    hashes = shingle_hashes(text, shingle_words)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def _syndrome_sql(parity_bits: int) -> str:
    """Build SQL for the syndrome: the XOR of the 1-based positions of code bits set in ``one``."""
    masks = [
        sum(
            1 << (position - 1)
            for position in range(1, 2**parity_bits)
            if position >> bit & 1
        )
        for bit in range(parity_bits)
    ]
    return " + ".join(
        f"bit_count(one & {mask}L) % 2 * {2**bit}" for bit, mask in enumerate(masks)
    )


def _build_flip_patterns(
    spark: SparkSession, parity_bits: int, max_distance: int
) -> DataFrame:
    """Enumerate all masks that flip at most ``_COVERING_RADIUS + max_distance`` bits.

    Applying a mask to a word with the same syndrome yields an anchor.
    """
    position_sets = (
        positions
        for count in range(_COVERING_RADIUS + max_distance + 1)
        for positions in combinations(range(1, 2**parity_bits), count)
    )
    position_sets = list(islice(position_sets, _MAX_FLIP_PATTERNS + 1))
    if len(position_sets) > _MAX_FLIP_PATTERNS:
        raise ValueError(
            f"a distance of {max_distance} reaches too many anchors of this code"
        )
    patterns = {
        "syndrome": pa.array(
            [reduce(xor, positions, 0) for positions in position_sets], pa.int32()
        ),
        "flip": pa.array(
            [
                sum(1 << (position - 1) for position in positions)
                for positions in position_sets
            ]
        ),
    }
    return spark.createDataFrame(pa.table(patterns))
