"""Reconcile the warehouse layers and detect data that the load rules drop or double-count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from humpyard.functions.calendar import period_start
from humpyard.functions.keys import all_not_null
from humpyard.functions.measures import tonnes_or_zero
from humpyard.model import SHIPMENT_KEY, Dimension, exclude_columns
from humpyard.operators.combine import join_null_safe, union_all
from humpyard.operators.lookups import DimensionFrames


def compare_fact_to_mart(fact: DataFrame, mart: DataFrame) -> DataFrame:
    """Return shipment keys that differ between fact and mart, with the first matching finding."""
    finding_expr = """CASE
        WHEN mart_rows = 0 THEN 'missing_in_mart'
        WHEN fact_rows = 0 THEN 'missing_in_fact'
        WHEN mart_load < fact_load THEN 'mart_behind'
        WHEN mart_load > fact_load THEN 'mart_ahead'
        WHEN mart_rows <> fact_rows THEN 'copies_differ'
    END AS finding"""
    return (
        fact.selectExpr(*SHIPMENT_KEY, "load_dttm", "true AS in_fact")
        .union(mart.selectExpr(*SHIPMENT_KEY, "load_dttm", "false"))
        .groupBy(*SHIPMENT_KEY)
        .agg(
            expr("count_if(in_fact) AS fact_rows"),
            expr("count_if(NOT in_fact) AS mart_rows"),
            expr("max(load_dttm) FILTER (WHERE in_fact) AS fact_load"),
            expr("max(load_dttm) FILTER (WHERE NOT in_fact) AS mart_load"),
        )
        .selectExpr("*", finding_expr)
        .filter("finding IS NOT NULL")
    )


def compare_staging_to_load_log(reports: DataFrame, load_log: DataFrame) -> DataFrame:
    """Compare each staged file with its successful load log entries and add a ``verdict``."""
    staged_counts = reports.groupBy("source_file_name").agg(
        count("*").alias("staged_rows"),
        count_distinct("load_dttm").alias("staged_loads"),
    )
    logged_counts = (
        load_log.filter("status = 'success'")
        .groupBy(expr("file_name AS source_file_name"))
        .agg(
            F.sum("rows_inserted").alias("logged_rows"),
            count("*").alias("logged_loads"),
        )
    )
    verdict_expr = """CASE
        WHEN staged_loads > 1 THEN 'loaded_twice'
        WHEN logged_loads = 0 THEN 'unlogged'
        WHEN logged_rows <> staged_rows THEN 'count_differs'
        ELSE 'ok'
    END AS verdict"""
    return (
        staged_counts.join(logged_counts, "source_file_name", "left")
        .fillna(0)
        .selectExpr("*", verdict_expr)
    )


def summarize_lookup_misses(
    reports: DataFrame, dimensions: DimensionFrames
) -> DataFrame:
    """Aggregate row count and volume by dimension, load month and lookup ``outcome``."""
    return (
        union_all(
            _lookup_outcomes(reports, dimension, df)
            for dimension, df in dimensions.items()
        )
        .groupBy("dimension", "load_month", "outcome")
        .agg(
            F.sum("staged_rows").alias("staged_rows"),
            expr("CAST(sum(volume) AS DECIMAL(20,2)) AS volume"),
        )
    )


def _lookup_outcomes(
    reports: DataFrame, dimension: Dimension, dimension_rows: DataFrame
) -> DataFrame:
    load_month = period_start("load_dttm", "month").alias("load_month")
    lookup_totals = reports.groupBy(*dimension.lookup, load_month).agg(
        count("*").alias("staged_rows"), F.sum("volume").alias("volume")
    )
    match_counts = dimension_rows.groupBy(*dimension.lookup).agg(
        count("*").alias("matches")
    )
    outcome_expr = f"""CASE
        WHEN NOT ({all_not_null(dimension.required)}) THEN 'null_field'
        WHEN matches IS NULL THEN 'no_match'
        WHEN matches = 1 THEN 'one_match'
        ELSE 'several_matches'
    END AS outcome"""
    return join_null_safe(
        lookup_totals, match_counts, dimension.lookup, "matches"
    ).selectExpr(
        f"'{dimension.name}' AS dimension",
        "load_month",
        outcome_expr,
        "staged_rows",
        "volume",
    )


def find_double_counted_shipments(fact: DataFrame) -> DataFrame:
    """Find shipments duplicated by a correction to their volume or tariff.

    Both columns are part of the shipment key, so such a correction inserts a new row. The latest
    row is treated as current, and the excess is the amount that the other rows add to the totals.
    """
    journey_key = exclude_columns(SHIPMENT_KEY, "volume", "tariff")
    variants = (
        fact.filter(all_not_null(exclude_columns(journey_key, "container_number")))
        .groupBy(*SHIPMENT_KEY)
        .agg(count("*").alias("copies"), expr("max(struct(load_dttm, id)) AS newest"))
        .fillna(0, ["volume", "tariff"])
    )
    return (
        variants.groupBy(*journey_key)
        .agg(
            count("*").alias("variants"),
            F.sum("copies").alias("fact_rows"),
            expr("max(newest).id AS current_id"),
            tonnes_or_zero("sum(volume * copies) - max_by(volume, newest)").alias(
                "excess_volume"
            ),
            expr("sum(tariff * copies) - max_by(tariff, newest) AS excess_tariff"),
        )
        .filter("variants > 1")
    )
