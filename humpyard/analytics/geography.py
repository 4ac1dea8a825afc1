"""Geography dashboard metrics by freight origin and destination."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc_nulls_last, expr, row_number

from humpyard.functions.measures import MEASURES, measure_aggregates, rollup_aggregates
from humpyard.operators.graph import page_rank

DEPARTURE_LEVELS = ("departure_country", "departure_region", "departure_station_sng")
TOP_COUNTRIES = 10


def top_countries(
    mart: DataFrame, country_col: str, top_n: int = TOP_COUNTRIES
) -> DataFrame:
    """Return the top countries in ``country_col`` by volume, breaking ties by name."""
    sort_order = [desc_nulls_last("volume"), country_col]
    totals = (
        mart.filter(col(country_col).isNotNull())
        .groupBy(country_col)
        .agg(*measure_aggregates())
    )
    top_rows = totals.orderBy(*sort_order).limit(top_n)
    return top_rows.select(
        row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def rollup_hierarchy(
    mart: DataFrame, levels: Sequence[str] = DEPARTURE_LEVELS
) -> DataFrame:
    """Roll up the measures over a hierarchy. ``depth`` distinguishes subtotals from null values."""
    depth_expr = f"CAST({len(levels)} - bit_count(grouping_id()) AS INT) AS depth"
    return (
        mart.groupBy(*levels)
        .agg(*measure_aggregates())
        .rollup(*levels)
        .agg(expr(depth_expr), *rollup_aggregates())
        .select("depth", *levels, *MEASURES)
    )


def country_flows(mart: DataFrame) -> DataFrame:
    """Aggregate the measures by ordered country pair and add the volume net of the reverse flow."""
    pair_cols = ("departure_country", "destination_country")
    two_way_volume = "sum(coalesce(volume, 0)) OVER (PARTITION BY least({0}, {1}), greatest({0}, {1}))"
    net_volume = f"if({' = '.join(pair_cols)}, 0, 2 * coalesce(volume, 0) - {two_way_volume.format(*pair_cols)})"
    return (
        mart.filter("departure_country IS NOT NULL AND destination_country IS NOT NULL")
        .groupBy(*pair_cols)
        .agg(*measure_aggregates())
        .selectExpr("*", f"CAST({net_volume} AS DECIMAL(21,2)) AS net_volume")
    )


def rank_stations(mart: DataFrame) -> DataFrame:
    """Compute each station's sent and received counts and its PageRank in the shipment graph."""
    edges = (
        mart.selectExpr(
            "departure_station_sng_code AS source",
            "destination_station_sng_code AS target",
        )
        .filter("source IS NOT NULL AND target IS NOT NULL")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges).selectExpr(
        "node AS station_code", "weight_out AS sent", "weight_in AS received", "score"
    )
