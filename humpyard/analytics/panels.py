"""Interactive dashboard queries: filters, the filter cube and per-panel metrics."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, explode, expr, grouping_id, lit

from humpyard.analytics.geography import TOP_COUNTRIES
from humpyard.functions.calendar import shipment_month
from humpyard.functions.measures import MEASURES, measure_aggregates, rollup_aggregates
from humpyard.scratch import checkpoint

_PANEL_LABEL_EXPRS = {
    "month": "substring_index(CAST(shipment_date AS STRING), '-', 2)",
    "wagon_type": "wagon_type",
    "cargo_class": "CAST(cargo_class AS STRING)",
    "sending_country": "departure_country",
    "receiving_country": "destination_country",
}
_TOP_N_PANELS = ["sending_country", "receiving_country"]

# Drill-down levels for each dashboard, from coarsest to finest.
HIERARCHIES = {
    "time": (
        "substring_index(CAST(shipment_date AS STRING), '-', 1)",
        _PANEL_LABEL_EXPRS["month"],
        "shipment_date",
    ),
    "cargo": ("cargo_class", "cargo_code", "wagon_type"),
    "destination": (
        "destination_country",
        "destination_region",
        "destination_station_sng",
    ),
}
_LEVEL_COLUMNS = ("level_1", "level_2", "level_3")


def filter_shipments(
    mart: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
    cargo_classes: Collection[int] | None = None,
    shipment_categories: Collection[str] | None = None,
    departure_countries: Collection[str] | None = None,
    destination_countries: Collection[str] | None = None,
) -> DataFrame:
    """Return the mart rows matching all given filters. Dates are inclusive; nulls never match.

    The result can replace the mart in any dashboard function. All filters are pushed down to the
    scan.
    """
    if first_day is not None:
        mart = mart.filter(f"shipment_date >= DATE '{first_day.isoformat()}'")
    if last_day is not None:
        mart = mart.filter(f"shipment_date <= DATE '{last_day.isoformat()}'")
    for column, allowed_values in (
        ("cargo_class", cargo_classes),
        ("shipment_category", shipment_categories),
        ("departure_country", departure_countries),
        ("destination_country", destination_countries),
    ):
        if allowed_values is not None:
            mart = mart.filter(col(column).isin(list(allowed_values)))
    return mart


def build_filter_cube(mart: DataFrame) -> DataFrame:
    """Build a cube of the measures over month, cargo class, wagon type group and departure country.

    ``rolled_up`` is the grouping ID: one bit per rolled-up column, from 8 for month to 1 for
    country. The mart is pre-aggregated at the finest grain to avoid expanding its rows 16-fold.
    """
    cube_cols = (
        "shipment_month",
        "cargo_class",
        "wagon_type_group",
        "departure_country",
    )
    return (
        mart.groupBy(shipment_month(), *cube_cols[1:])
        .agg(*measure_aggregates())
        .cube(*cube_cols)
        .agg(grouping_id().cast("int").alias("rolled_up"), *rollup_aggregates())
        .select("rolled_up", *cube_cols, *MEASURES)
    )


def compute_panel_metrics(mart: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate the measures and any ``extra_aggs`` by ``panel`` and ``label`` in a single scan."""
    stack_args = ", ".join(
        f"'{panel}', {label}" for panel, label in _PANEL_LABEL_EXPRS.items()
    )
    return (
        mart.selectExpr(
            "*", f"stack({len(_PANEL_LABEL_EXPRS)}, {stack_args}) AS (panel, label)"
        )
        .groupBy("panel", "label")
        .agg(*measure_aggregates(), *extra_aggs)
    )


def select_panel_rows(
    metrics: DataFrame, panels: Collection[str] = tuple(_PANEL_LABEL_EXPRS)
) -> DataFrame:
    """Select the rows of ``compute_panel_metrics`` that the given panels display.

    Country panels keep only the top countries by volume. Other panels keep all labels.
    """
    selected = metrics.filter(col("panel").isin(list(panels)))
    result = selected.filter(~col("panel").isin(_TOP_N_PANELS))
    for panel in _TOP_N_PANELS:
        if panel in panels:
            countries = selected.filter(f"panel = '{panel}' AND label IS NOT NULL")
            top_rows = countries.orderBy(desc_nulls_last("volume"), "label").limit(
                TOP_COUNTRIES
            )
            result = result.union(top_rows)
    return result


def dashboards_with_total(mart: DataFrame) -> DataFrame:
    """Return the rows of all panels plus a ``total`` row, which is present even for empty input."""
    metrics = checkpoint(compute_panel_metrics(mart))
    total = (
        metrics.filter("panel = 'month'")
        .agg(*rollup_aggregates())
        .fillna(0, "shipments")
    )
    return select_panel_rows(metrics).union(
        total.selectExpr("'total'", "NULL", *MEASURES)
    )


def rollup_all_hierarchies(mart: DataFrame) -> DataFrame:
    """Roll up the measures to every ``depth`` of all ``HIERARCHIES`` in a single scan.

    Levels deeper than a row's depth are null; a null at any other level is a missing value. Depth 0
    is the grand total, which is present even for empty input.
    """
    stack_args = ", ".join(
        f"'{name}', " + ", ".join(f"CAST({level} AS STRING)" for level in levels)
        for name, levels in HIERARCHIES.items()
    )
    group_cols = ("hierarchy", *_LEVEL_COLUMNS)
    rolled_up = (
        mart.selectExpr(
            "*", f"stack({len(HIERARCHIES)}, {stack_args}) AS ({', '.join(group_cols)})"
        )
        .groupBy(*group_cols)
        .agg(*measure_aggregates())
        .unionByName(_empty_hierarchy_totals(mart), allowMissingColumns=True)
        .groupingSets(
            [group_cols[:length] for length in range(1, len(group_cols) + 1)],
            *group_cols,
        )
        .agg(
            expr(f"int({len(_LEVEL_COLUMNS)} - bit_count(grouping_id())) AS depth"),
            *rollup_aggregates(),
        )
    )
    filtered = rolled_up.filter("depth = 0 OR shipments > 0")
    return filtered.select("hierarchy", "depth", *_LEVEL_COLUMNS, *MEASURES)


def _empty_hierarchy_totals(mart: DataFrame) -> DataFrame:
    hierarchy_col = explode(lit(list(HIERARCHIES))).alias("hierarchy")
    return mart.sparkSession.range(1).select(hierarchy_col, lit(0).alias("shipments"))
