"""Approximate aggregations that use small, mergeable sketches to avoid shuffling all values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from humpyard.functions.calendar import shipment_month

# 2^14 registers: a standard error of 0.8% in 8 KiB per sketch.
_HLL_LG_CONFIG_K = 14
# Bounds the quantile rank error to 1/10,000 of a group's row count.
_QUANTILE_ACCURACY = 10_000


def estimate_active_fleet(mart: DataFrame) -> DataFrame:
    """Estimate distinct wagon and container counts per month, per year and overall.

    The mart is scanned once into monthly HyperLogLog sketches, which are merged for longer periods.
    """
    id_columns = {"wagons": "wagon_number", "containers": "container_number"}
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    sketch_exprs = (
        f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_HLL_LG_CONFIG_K}) AS {name}"
        for name, column in id_columns.items()
    )
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union_agg({name})) AS {name}" for name in id_columns
    )
    periods_expr = """stack(
        3, 'month', shipment_month, 'year', trunc(shipment_month, 'year'), 'all', NULL
    ) AS (grain, period_start)"""
    return (
        mart.filter("shipment_date IS NOT NULL")
        .groupBy(shipment_month(), "wagon_type_group")
        .agg(count("*").alias("shipments"), *map(expr, sketch_exprs))
        .selectExpr("*", periods_expr)
        .groupBy("grain", "period_start", "wagon_type_group")
        .agg(F.sum("shipments").alias("shipments"), *map(expr, estimate_exprs))
    )


def tariff_quantiles(mart: DataFrame) -> DataFrame:
    """Compute exact min/max and approximate p50/p90/p99 tariffs by cargo class and transport type."""
    quantiles_expr = (
        f"approx_percentile(tariff, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    return (
        mart.filter("tariff IS NOT NULL")
        .groupBy("cargo_class", "transport_type")
        .agg(
            count("*").alias("shipments"),
            F.min("tariff").alias("min_tariff"),
            F.max("tariff").alias("max_tariff"),
            expr(f"{quantiles_expr} AS found"),
        )
        .selectExpr(
            "* EXCEPT (found)", "found[0] AS p50", "found[1] AS p90", "found[2] AS p99"
        )
    )
