"""Tests for SimHash fingerprints and the anchor join against brute-force implementations."""

import re
from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from humpyard.llm import queries
from humpyard.llm.components import assign_components
from humpyard.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    cluster_by_simhash,
)
from tests.helpers import values
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    reference_connected_components,
    read_stored_texts,
)


def brute_force(text):
    words = re.findall(
        r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def test_fingerprints_match_brute_force(spark):
    texts = [
        "",
        "One",
        "A b",
        "É\u00a0x\x0by\x1cz  w",
        "a b c d",
        "a b c " * 9,
        generate_text(1),
        None,
    ]
    rows = values(
        cluster_by_simhash(documents(spark, enumerate(texts))), "doc_id", "fingerprint"
    )
    assert [fingerprint % 2**64 for _, fingerprint in rows] == list(
        map(brute_force, texts)
    )


@pytest.mark.parametrize(("distance", "parity_bits"), [(2, 5), (2, 6), (3, 4), (1, 3)])
def test_anchor_join_finds_each_near_duplicate_pair_once(spark, distance, parity_bits):
    rng = Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(900):
        fingerprints.append(rng.choice(fingerprints) ^ 1 << rng.randrange(64))
    signed_fingerprints = {value - 2**64 * (value >> 63) for value in fingerprints}
    pairs_df = find_near_duplicate_pairs(
        spark.createDataFrame(signed_fingerprints, "long"), distance, parity_bits
    )
    all_pairs = combinations(sorted(signed_fingerprints), 2)
    expected = [
        (a, b) for a, b in all_pairs if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs_df.collect()) == expected


def test_chain_spanning_partitions_forms_one_component(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes_df = spark.range(20).selectExpr("id AS node", "100 - id AS first_id")
    components_df = assign_components(
        nodes_df, spark.range(18).selectExpr("id", "id + 1")
    )
    assert values(components_df, "component_id") == [81] + [82] * 19


def test_keeps_one_row_per_cluster_with_edge_case_rows(spark):
    near_duplicates = [
        (1, generate_text(9, 5000)),
        (2, generate_text(9, 5000) + " end"),
    ]
    docs = documents(
        spark, [*near_duplicates, *edge_case_rows(), (None, generate_text(2))]
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and set(
        values(deduplicated_df, "row_key")
    ) == {"row_key"}
    assert values(deduplicated_df, "doc_id") == [1, 901, 904, 905, 907, None]
    component_ids = values(cluster_by_simhash(docs), "component_id")
    assert component_ids == [1, 1, 901, 901, 901, 904, 905, 905, 905, 907, 907, None]
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_dataset_clusters_match_brute_force(spark, data_dir):
    fingerprints = {
        doc_id: brute_force(text)
        for doc_id, text in read_stored_texts(data_dir).items()
    }
    neighbours = {
        a: [
            b
            for b in fingerprints
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
        ]
        for a in fingerprints
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(neighbours).items()
    ]
    result_df = queries.simhash_duplicates(spark, data_dir)
    assert values(result_df, *result_df.columns) == sorted(expected)
