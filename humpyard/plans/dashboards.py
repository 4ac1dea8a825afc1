"""Serve dashboards from a warehouse with filtered mart queries and summary tables."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType

from humpyard.analytics.panels import (
    build_filter_cube,
    compute_panel_metrics,
    select_panel_rows,
    filter_shipments,
)
from humpyard.functions.calendar import truncate_date
from humpyard.model import (
    BIGINT,
    DATE,
    MART,
    SMALLINT,
    TEXT,
    TOTAL_TONNES,
    Table,
    build_schema,
)
from humpyard.scratch import checkpoint
from humpyard.session import run_concurrently
from humpyard.sources.warehouse import UNDATED, Edition, Warehouse

_MEASURES = dict(shipments=BIGINT, volume=TOTAL_TONNES, tariff=BIGINT, wagon_km=BIGINT)
_PANEL_SCHEMA = build_schema(panel=TEXT, label=TEXT, **_MEASURES)

# Maps each dashboard table to the panels it contains.
DASHBOARDS = {
    Table("mart", "traffic_dashboard", _PANEL_SCHEMA): ("month",),
    Table("mart", "cargo_dashboard", _PANEL_SCHEMA): ("wagon_type", "cargo_class"),
    Table("mart", "geography_dashboard", _PANEL_SCHEMA): (
        "sending_country",
        "receiving_country",
    ),
}
FILTER_CUBE = Table(
    "mart",
    "filter_cube",
    build_schema(
        rolled_up=IntegerType(),
        shipment_month=DATE,
        cargo_class=SMALLINT,
        wagon_type_group=TEXT,
        departure_country=TEXT,
        **_MEASURES,
    ),
)


def select_from_mart(
    edition: Edition,
    first_day: date | None = None,
    last_day: date | None = None,
    **filters: Collection | None,
) -> DataFrame:
    """Apply ``filter_shipments`` to the mart, pruning partitions by date before listing files."""
    periods = None
    if first_day or last_day:
        lower_bound = truncate_date(first_day or date.min, edition.grain)
        upper_bound = last_day or date.max
        stored_periods = {folder.period for folder in edition.folders(MART)} - {
            None,
            UNDATED,
        }
        periods = {
            period
            for period in stored_periods
            if str(lower_bound) <= period <= str(upper_bound)
        }
    return filter_shipments(edition.read(MART, periods), first_day, last_day, **filters)


def publish_dashboards(warehouse: Warehouse) -> None:
    """Overwrite the traffic, cargo and geography tables using a single scan of the mart."""
    with warehouse.draft() as draft:
        metrics = checkpoint(compute_panel_metrics(draft.read(MART)))
        writes = [
            partial(draft.replace, table, select_panel_rows(metrics, panels))
            for table, panels in DASHBOARDS.items()
        ]
        run_concurrently(draft.spark, writes)


def publish_filter_cube(warehouse: Warehouse) -> None:
    """Overwrite the cube that pre-aggregates every combination of the four dashboard filters."""
    with warehouse.draft() as draft:
        draft.replace(FILTER_CUBE, build_filter_cube(draft.read(MART)))
