"""Initialize a warehouse, either empty or from a snapshot, and export snapshots."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import SparkSession

from humpyard.model import WAREHOUSE_TABLES, Table
from humpyard.session import run_concurrently
from humpyard.sources.dataset import Dataset
from humpyard.sources.warehouse import Warehouse


def set_up_warehouse(
    spark: SparkSession,
    location: str,
    snapshot: str | None = None,
    grain: str = "month",
) -> Warehouse:
    """Create empty tables at ``location`` if they do not exist, then restore ``snapshot`` if given.

    Restoring atomically replaces the dimensions, the fact table and the mart with exact copies.
    It is idempotent and does not clean data or reassign ids.
    """
    warehouse = Warehouse(spark, location, grain)
    if snapshot is not None:
        source = Dataset(spark, snapshot)
        with warehouse.draft() as draft:
            copy_tasks = [
                partial(draft.copy_in, table, source.read(table))
                for table in WAREHOUSE_TABLES
            ]
            run_concurrently(spark, copy_tasks)
            # Load progress recorded for the replaced tables does not apply to the restored ones.
            draft.marks.clear()
    return warehouse


def take_snapshot(
    warehouse: Warehouse, folder: str, tables: Iterable[Table] = WAREHOUSE_TABLES
) -> None:
    """Export a consistent snapshot of the tables to a new dataset folder."""
    edition = warehouse.current()
    target = Dataset(warehouse.spark, folder)
    copy_tasks = [
        partial(edition.read(table).write.parquet, target.path(table))
        for table in tables
    ]
    run_concurrently(warehouse.spark, copy_tasks)
