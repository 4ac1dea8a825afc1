"""Queries that simulate daily warehouse operations: incremental loads, live views and rollbacks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from humpyard.analytics.panels import compute_panel_metrics, select_panel_rows
from humpyard.functions.keys import digest, columns_equal
from humpyard.model import (
    DAILY_BATCHES,
    FACT,
    LOAD_LOG,
    MART,
    STAGING,
    WAREHOUSE_TABLES,
    exclude_columns,
)
from humpyard.operators.combine import union_all
from humpyard.operators.sieve import split_by_bloom_filter
from humpyard.plans.backfill import load_periods
from humpyard.plans.ingest import deliver_to_mart
from humpyard.plans.load import load_new_staging, load_warehouse
from humpyard.plans.snapshot import set_up_warehouse
from humpyard.plans.withdraw import withdraw_files
from humpyard.quality.integrity import refusal_logged
from humpyard.quality.profiles import monthly_changes, with_change
from humpyard.quality.reconciliation import compare_staging_to_load_log
from humpyard.queries.deliveries import RUN_TIME
from humpyard.queries.warehouse import with_stored_id
from humpyard.scratch import Scratch, checkpoint
from humpyard.sources.catalog import register_views, view_name
from humpyard.sources.dataset import Dataset
from humpyard.sources.warehouse import Warehouse

EARLIER_RUN_TIME = datetime(2026, 1, 24)


def load_one_day_into_standing_warehouse(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Load each daily batch and summarize its changes to the fact table and the mart by month."""
    dataset = Dataset(spark, data_dir)
    warehouse = set_up_warehouse(
        spark, dataset.working_copy().location, snapshot=data_dir
    )
    before = warehouse.current()
    empty_df = before.read(FACT, periods=())
    summaries = [(None, FACT, monthly_changes(empty_df, empty_df))]
    for day, _ in load_periods(dataset.read(DAILY_BATCHES), warehouse, "day"):
        after = warehouse.current()
        for table in (FACT, MART):
            written_periods = {
                partition.period
                for partition in after.folders(table, since=before.number)
            }
            changes_df = monthly_changes(
                before.read(table, written_periods), after.read(table, written_periods)
            )
            summaries.append((day, table, changes_df))
        before = after
    return union_all(
        changes_df.select(
            lit(day).cast("date").alias("load_day"),
            lit(table.name).alias("table_name"),
            "*",
        )
        for day, table, changes_df in summaries
    )


def run_new_files_into_standing_warehouse(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Ingest the growing inbox in two runs and return the mart rows they wrote.

    ``run_no`` identifies the last run that wrote each row.
    """
    dataset = Dataset(spark, data_dir)
    location = dataset.working_copy(*WAREHOUSE_TABLES).location
    pre_run_marts = []
    for run_time, cutoff in ((EARLIER_RUN_TIME, EARLIER_RUN_TIME), (RUN_TIME, None)):
        warehouse = Warehouse(spark, location)
        pre_run_marts.append(warehouse.read(MART))
        with refusal_logged():
            deliver_to_mart(dataset.inbox, warehouse, run_time, cutoff)
    changed_df = with_change(pre_run_marts[0], warehouse.read(MART)).filter(
        "change IS NOT NULL"
    )
    written_df, _ = split_by_bloom_filter(
        with_stored_id(dataset, warehouse, MART), changed_df, ["id"]
    )
    written_df = with_change(pre_run_marts[0], written_df)
    written_df = with_change(
        pre_run_marts[1], written_df.filter("change IS NOT NULL").drop("change")
    )
    return written_df.selectExpr(
        "if(change IS NULL, 1, 2) AS run_no", "* EXCEPT (change)"
    )


def dashboards_follow_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard metrics read from the same SQL view before and after a load."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(*WAREHOUSE_TABLES)
    register_views(warehouse, prefix="rehearsal_", temporary=True)
    mart_view = view_name(warehouse.current(), MART)

    def capture_metrics(label: str) -> DataFrame:
        metrics_df = compute_panel_metrics(
            spark.table(mart_view), F.max("load_dttm").alias("newest_load")
        )
        return select_panel_rows(checkpoint(metrics_df)).select(
            lit(label).alias("moment"), "*"
        )

    before_df = capture_metrics("before")
    with refusal_logged():
        load_warehouse(dataset.read(STAGING), warehouse)
    return before_df.union(capture_metrics("after"))


def withdraw_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back unlogged or miscounted files and return the deleted or updated mart rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(STAGING)
    with refusal_logged():
        load_new_staging(warehouse)
    before_df = warehouse.read(MART)
    reconciliation_df = compare_staging_to_load_log(
        dataset.read(STAGING), dataset.read(LOAD_LOG)
    )
    withdraw_files(
        warehouse, reconciliation_df.filter("verdict IN ('unlogged', 'count_differs')")
    )
    with refusal_logged():
        load_new_staging(warehouse)
    columns = exclude_columns(MART.columns, "id")
    marts = before_df, warehouse.read(MART)
    old_hashes_df, new_hashes_df = (
        mart.selectExpr("id", f"{digest(columns)} AS content") for mart in marts
    )
    changed_ids_df = Scratch(spark).keep(
        old_hashes_df.join(new_hashes_df, ["id", "content"], "left_anti").select("id")
    )
    old_df, new_df = (
        split_by_bloom_filter(mart, changed_ids_df, ["id"])[0] for mart in marts
    )
    return (
        old_df.alias("old")
        .join(new_df.alias("new"), expr("old.id = new.id"), "left")
        .filter(f"NOT ({columns_equal('old', 'new', MART.columns)})")
        .selectExpr(
            "if(new.id IS NULL, 'removed', 'revised') AS change_type",
            *(
                f"if(new.id IS NULL, old.{name}, new.{name}) AS {name}"
                for name in columns
            ),
        )
    )
