"""Queries for the traffic, cargo and geography dashboards."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from humpyard.analytics import cargo, geography, panels, traffic
from humpyard.model import CARGO, FACT, MART, SENDER
from humpyard.operators.combine import union_all
from humpyard.plans.dashboards import FILTER_CUBE, publish_filter_cube, select_from_mart
from humpyard.session import run_concurrently
from humpyard.sources.dataset import Dataset

# Default filters for ``filter_shipments``, used when the caller passes none.
SAVED_SELECTION = {
    "first_day": date(2024, 2, 15),
    "last_day": date(2024, 11, 14),
    "cargo_classes": (1, 2),
    "departure_countries": ("Велмория", "Тарсения"),
    "destination_countries": ("Велмория", "Ольдания", "Кердастан"),
}
SAVED_SELECTIONS = {
    "dates": {"first_day": date(2024, 10, 1), "last_day": date(2024, 10, 31)},
    "class": {"cargo_classes": (3,)},
    "corridor": SAVED_SELECTION,
}


def traffic_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate shipments, volume, tariff and distance by day, week, month, quarter and year."""
    return traffic.traffic_over_time(Dataset(spark, data_dir).read(MART))


def monthly_traffic_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year volume growth per transport type."""
    return traffic.monthly_growth(Dataset(spark, data_dir).read(MART))


def daily_traffic_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily volume per wagon type group, with a 7-day average and YTD total."""
    return traffic.daily_series(Dataset(spark, data_dir).read(MART))


def shipments_in_transit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipments and tonnes in transit per day and destination railway."""
    return traffic.in_transit_daily(Dataset(spark, data_dir).read(MART))


def volume_by_wagon_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic measures by wagon type group and wagon type."""
    return cargo.summarize_by_wagon_type(Dataset(spark, data_dir).read(MART))


def volume_by_cargo_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic measures and volume share by cargo class."""
    return cargo.summarize_by_cargo_class(Dataset(spark, data_dir).read(MART))


def tariff_per_tonne_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tonne-km, mean haul and unit price by quarter, cargo class and transport type."""
    return cargo.tariff_per_tonne_km(Dataset(spark, data_dir).read(MART))


def top_cargo_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five cargo types by volume for each departure country."""
    dataset = Dataset(spark, data_dir)
    return cargo.top_cargo_per_country(
        *map(dataset.read, (FACT, SENDER.table, CARGO.table))
    )


def top_sending_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten departure countries by volume."""
    return geography.top_countries(
        Dataset(spark, data_dir).read(MART), "departure_country"
    )


def top_receiving_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten destination countries by volume."""
    return geography.top_countries(
        Dataset(spark, data_dir).read(MART), "destination_country"
    )


def drill_down_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic measures by departure country, region and station, with a grand total."""
    return geography.rollup_hierarchy(Dataset(spark, data_dir).read(MART))


def country_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traffic for each country pair and its volume net of the reverse flow."""
    return geography.country_flows(Dataset(spark, data_dir).read(MART))


def filter_shipments(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Return the mart rows matching a selection; see ``panels.filter_shipments`` for filters."""
    snapshot = Dataset(spark, data_dir).edition(MART)
    return select_from_mart(snapshot, **(selection or SAVED_SELECTION))


def dashboards_under_selection(
    spark: SparkSession,
    data_dir: str,
    selections: Mapping[str, Mapping] = SAVED_SELECTIONS,
) -> DataFrame:
    """Compute the measures of all three dashboards, plus a total, for each named selection."""
    snapshot = Dataset(spark, data_dir).edition(MART)

    def build_panels(name: str) -> DataFrame:
        panel_rows = panels.dashboards_with_total(
            select_from_mart(snapshot, **selections[name])
        )
        return panel_rows.select(lit(name).alias("selection"), "*")

    return union_all(
        run_concurrently(spark, [partial(build_panels, name) for name in selections])
    )


def drill_down_dashboards(spark: SparkSession, data_dir: str, **selection) -> DataFrame:
    """Roll up measures along the time, cargo and destination hierarchies for a selection."""
    return panels.rollup_all_hierarchies(
        select_from_mart(Dataset(spark, data_dir).edition(MART), **selection)
    )


def dashboard_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary cube over month, cargo class, wagon type group and departure country."""
    warehouse = Dataset(spark, data_dir).working_copy(MART)
    publish_filter_cube(warehouse)
    return warehouse.read(FILTER_CUBE)
