"""Connected components and PageRank implemented with iterative joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from humpyard.operators.combine import NUM_SALTS, join_null_safe
from humpyard.scratch import Scratch, checkpoint

_CHECKPOINT_INTERVAL = 5


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, its component's smallest node. Roots are omitted.

    ``pairs_df`` is a two-column edge list. This alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), so a chain of n nodes
    takes about log n iterations. Neighbors are only aggregated, never collected into lists.
    """
    scratch = Scratch(pairs_df.sparkSession)
    edges_df = scratch.keep(
        _orient_edges(pairs_df.toDF("node", "root"), "node", "root")
    )
    while not _is_star_forest(edges_df):
        with scratch as previous_scratch:
            scratch = Scratch(pairs_df.sparkSession)
            edges_df = scratch.keep(
                _small_star(previous_scratch.keep(_large_star(edges_df)))
            )
    return edges_df


def _orient_edges(pairs_df: DataFrame, src_column: str, dst_column: str) -> DataFrame:
    """Return distinct edges from the larger ``node`` to the smaller ``root``, without self-loops."""
    return (
        pairs_df.filter(f"{src_column} <> {dst_column}")
        .selectExpr(
            f"greatest({src_column}, {dst_column}) AS node",
            f"least({src_column}, {dst_column}) AS root",
        )
        .distinct()
    )


def _symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.selectExpr(
        "stack(2, node, root, root, node) AS (centre, neighbour)"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    neighbors_df = _symmetrize_edges(edges_df)
    min_nodes_df = neighbors_df.groupBy("centre").agg(
        expr("least(centre, min(neighbour)) AS lowest")
    )
    larger_neighbors_df = join_null_safe(
        neighbors_df.filter("neighbour > centre"), min_nodes_df, ["centre"], "lowest"
    )
    return _orient_edges(larger_neighbors_df, "neighbour", "lowest")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_nodes_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    relinked_df = join_null_safe(edges_df, min_nodes_df, ["node"], "lowest").selectExpr(
        "if(root = lowest, node, root) AS moved", "lowest"
    )
    return _orient_edges(relinked_df, "moved", "lowest")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    return (
        _symmetrize_edges(edges_df)
        .groupBy("centre")
        .agg(expr("count(*) > 1 AND bool_or(neighbour < centre) AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def page_rank(
    edges_df: DataFrame, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each ``node``'s ``weight_out``, ``weight_in`` and PageRank ``score``.

    ``edges_df`` has one row per non-null ``source`` and ``target``, with a positive ``weight``.

    Rank that is redistributed uniformly, by teleportation or from dangling nodes, is held by a
    virtual node (null) with the average transition probabilities of all nodes. Each of the
    ``num_iterations`` iterations is then one join and one sum, with no global total to collect in
    between. The virtual node links to every node, so its edges are salted to avoid skew.
    """
    with Scratch(edges_df.sparkSession) as scratch:
        return checkpoint(
            _iterate_page_rank(scratch.keep(edges_df), num_iterations, damping, scratch)
        )


def _iterate_page_rank(
    edges_df: DataFrame, num_iterations: int, damping: float, scratch: Scratch
) -> DataFrame:
    nodes_df = scratch.keep(
        edges_df.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, sent, got)"
        )
        .groupBy("node")
        .agg(F.sum("sent").alias("weight_out"), F.sum("got").alias("weight_in"))
    )
    num_nodes = max(nodes_df.count(), 1)
    edge_transitions_df = edges_df.join(nodes_df, expr("source = node")).selectExpr(
        "source", "target", f"{damping}D * weight / weight_out AS share"
    )
    teleport_transitions_df = nodes_df.selectExpr(
        "node", "NULL", f"if(weight_out = 0, 1D, 1 - {damping}D)"
    )
    node_transitions_df = edge_transitions_df.union(teleport_transitions_df)
    virtual_transitions_df = node_transitions_df.groupBy("target").agg(
        (F.sum("share") / num_nodes).alias("share")
    )
    transitions_df = node_transitions_df.unionByName(
        virtual_transitions_df, allowMissingColumns=True
    )
    salt_expr = f"if(source IS NULL, pmod(hash(target), {NUM_SALTS}), 0) AS salt"
    transitions_df = scratch.keep(transitions_df.selectExpr("*", salt_expr))

    virtual_node_df = transitions_df.filter("source IS NULL AND target IS NULL")
    ranks_df = virtual_node_df.selectExpr("source AS node", "1D AS held")
    for iteration in range(1, num_iterations + 1):
        ranks_df = (
            ranks_df.selectExpr(
                "*",
                f"explode(sequence(0, if(node IS NULL, {NUM_SALTS - 1}, 0))) AS copy",
            )
            .join(transitions_df, expr("node <=> source AND copy = salt"))
            .groupBy(expr("target AS node"))
            .agg(expr("sum(held * share) AS held"))
        )
        if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == num_iterations:
            ranks_df = checkpoint(ranks_df)
    base_rank = (
        ranks_df.filter("node IS NULL").select(F.sum("held") / num_nodes).scalar()
    )
    return nodes_df.join(ranks_df, "node", "left").select(
        *nodes_df.columns, (coalesce("held", lit(0.0)) + base_rank).alias("score")
    )
