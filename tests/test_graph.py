"""Test row numbering and graph operators against brute-force reference implementations."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import desc

from humpyard.analytics.companies import cluster_companies
from humpyard.operators.graph import connected_components, page_rank
from humpyard.operators.numbering import add_row_numbers
from humpyard.queries.insights import station_flow_rank
from tests.helpers import make_df, values


def dense_page_rank(edges, iterations=20):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    scores = np.full(len(nodes), 1 / len(nodes))
    for _ in range(iterations):
        scores = 0.15 / len(nodes) + 0.85 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )
    return np.column_stack([nodes, weights.sum(axis=1), weights.sum(axis=0), scores])


def test_row_numbers_and_running_totals_span_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(500).selectExpr("id", "id % 7 - 3 AS amount")
    numbered_df = add_row_numbers(df, [desc("id")], "place", running_total="amount")
    ids = range(499, -1, -1)
    expected = list(zip(range(1, 501), ids, accumulate(n % 7 - 3 for n in ids)))
    assert values(numbered_df, "place", "id", "cumulative_amount") == expected


def test_connected_components_handles_long_chains_and_hub_node(spark):
    chain = random.Random(4).sample(range(100), 100)
    hub_edges = [(299, leaf) for leaf in range(200, 299)]
    edges = [
        *pairwise(chain),
        *pairwise(range(100, 200)),
        *hub_edges,
        *hub_edges,
        (400, 400),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert values(components_df, "node", "root") == [
        (n, n - n % 100) for n in range(300) if n % 100
    ]


def test_clusters_companies_across_roles_ignoring_blanks_and_placeholders(spark):
    senders = [
        ("3", "A"),
        ("2", "B"),
        ("4", ""),
        ("5", ""),
        ("6", None),
        ("00", "A"),
        ("", "A"),
    ]
    senders += [("7", "C"), ("00", "C"), ("8", "a")]
    receivers = [("2", "A"), ("10", "B")]
    reports = [{"sender_okpo": code, "sender": name} for code, name in senders]
    reports += [{"receiver_okpo": code, "receiver": name} for code, name in receivers]
    clusters_df = cluster_companies([make_df(spark, reports)])
    assert values(clusters_df, *clusters_df.columns) == [
        *((code, "10", 3) for code in ("10", "2", "3")),
        *((code, code, 1) for code in "45678"),
    ]


@pytest.mark.parametrize("steps", [1, 3])
def test_page_rank_handles_self_loops_dangling_nodes_and_source_nodes(spark, steps):
    edges = [(1, 2, 3), (1, 3, 1), (2, 2, 5), (2, 4, 1), (5, 1, 1)]
    ranks_df = page_rank(
        spark.createDataFrame(edges, "source int, target int, weight long"), steps
    )
    np.testing.assert_allclose(
        values(ranks_df, *ranks_df.columns), dense_page_rank(edges, steps), 1e-12
    )


def test_station_flow_rank_matches_dense_page_rank(spark, data_dir, duck):
    edges = duck.sql("""
        SELECT departure_station_sng_code AS a, destination_station_sng_code AS b, count(*)
        FROM shipment_mart WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY ALL
    """).fetchall()
    ranks_df = station_flow_rank(spark, data_dir)
    np.testing.assert_allclose(
        values(ranks_df, *ranks_df.columns), dense_page_rank(edges), 1e-12
    )
