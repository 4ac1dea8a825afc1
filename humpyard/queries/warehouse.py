"""Queries that load, merge, repair, restore and export a working copy of the dataset."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from humpyard.model import (
    CARGO,
    CONSIGNEE,
    DIMENSION_TABLES,
    FACT,
    LINEAGE_COLUMNS,
    MART,
    SENDER,
    SHEET_ROWS,
    SHIPMENT_KEY,
    STAGING,
    WAGON,
    WAREHOUSE_TABLES,
    Dimension,
    Table,
    exclude_columns,
)
from humpyard.operators.combine import union_all
from humpyard.operators.lookups import look_up_foreign_keys
from humpyard.operators.merge import (
    NEWER_WINS_KEEPING_SENDER,
    NEWER_WINS_NULL_KEYS_DISTINCT,
    MergeRule,
)
from humpyard.operators.star import select_best_reports, denormalize
from humpyard.plans import load, repair
from humpyard.plans.backfill import backfill
from humpyard.plans.dashboards import DASHBOARDS, publish_dashboards
from humpyard.plans.export import export_deliveries
from humpyard.plans.snapshot import set_up_warehouse
from humpyard.plans.staging import stage_sheets
from humpyard.quality.integrity import find_overlong_regions, refusal_logged
from humpyard.quality.profiles import change_summary, delivery_summary, table_summary
from humpyard.queries.deliveries import RUN_TIME
from humpyard.scratch import checkpoint
from humpyard.sources.database import Database, embedded_database
from humpyard.sources.dataset import Dataset
from humpyard.sources.warehouse import Warehouse


def load_warehouse_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of staging into an empty warehouse and return the mart."""
    return _build_loaded_warehouse(Dataset(spark, data_dir)).read(MART).drop("id")


def load_warehouse_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staging incrementally into the existing warehouse and return the mart."""
    dataset = Dataset(spark, data_dir)
    return with_stored_id(
        dataset, _build_loaded_warehouse(dataset, *WAREHOUSE_TABLES), MART
    )


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun a load interrupted before the mart step and summarize the changes to each table."""
    dataset = Dataset(spark, data_dir)
    interrupted_warehouse = dataset.working_copy(*WAREHOUSE_TABLES)
    with refusal_logged():
        load.load_star(dataset.read(STAGING), interrupted_warehouse)
    restarted_warehouse = Warehouse(spark, interrupted_warehouse.location)
    with refusal_logged():
        load.load_warehouse(dataset.read(STAGING), restarted_warehouse)
    snapshot = restarted_warehouse.current()
    return union_all(
        change_summary(table, dataset.read(table), snapshot.read(table))
        for table in WAREHOUSE_TABLES
    )


def backfill_warehouse_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse from staging, one load quarter at a time, and return the mart."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    backfill(dataset.read(STAGING), warehouse)
    return warehouse.read(MART).drop("id")


def validate_load_before_publish(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the decoded sheets and return the cells that block the load; empty if it succeeds."""
    dataset = Dataset(spark, data_dir)
    warehouse = warehouse or dataset.working_copy()
    staging_result = stage_sheets(dataset.read(SHEET_ROWS), warehouse, RUN_TIME)
    rejected_df = staging_result.accepted
    with refusal_logged():
        load.load_new_staging(warehouse)
        rejected_df = rejected_df.limit(0)
    violations_df = find_overlong_regions(rejected_df, "row_id", "source_file_name")
    return violations_df.select(
        "row_id", "column_name", "source_file_name", "value_length"
    )


def load_without_misfit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart from the decoded sheets, skipping files that would fail load validation."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    stage_sheets(dataset.read(SHEET_ROWS), warehouse, RUN_TIME)
    load.load_new_staging(warehouse, skip_misfits=True)
    return warehouse.read(MART).drop("id")


def staging_to_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traffic, cargo and geography dashboard metrics from staging."""
    warehouse = _build_loaded_warehouse(Dataset(spark, data_dir))
    publish_dashboards(warehouse)
    return union_all(map(warehouse.current().read, DASHBOARDS))


def restore_warehouse_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the dataset twice and return control totals per table; restores are idempotent."""
    location = Dataset(spark, data_dir).working_copy().location
    set_up_warehouse(spark, location, snapshot=data_dir)
    restored = set_up_warehouse(spark, location, snapshot=data_dir).current()
    return union_all(
        table_summary(table, restored.read(table)) for table in WAREHOUSE_TABLES
    )


def export_staging_to_database(
    spark: SparkSession, data_dir: str, target: Database | None = None
) -> DataFrame:
    """Export staging to ``target`` and read back the control totals of each delivery.

    Uses an embedded database if ``target`` is not given.
    """
    with nullcontext(target) if target else embedded_database(spark) as database:
        export_deliveries(
            Dataset(spark, data_dir).read(STAGING), database, STAGING.name
        )
        exported_df = database.read(
            STAGING.name, STAGING.schema, split_by="wagon_number"
        )
        return checkpoint(delivery_summary(exported_df))


def upsert_wagon_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into the wagon dimension, keeping the latest values and existing ids."""
    return _run_dimension_merge(Dataset(spark, data_dir), WAGON)


def upsert_sender_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into the sender dimension, keeping the latest values and existing ids."""
    return _run_dimension_merge(Dataset(spark, data_dir), SENDER)


def upsert_consignee_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into the consignee dimension, keeping the latest values and existing ids."""
    return _run_dimension_merge(Dataset(spark, data_dir), CONSIGNEE)


def merge_cargo_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staging into the cargo dimension, keeping the latest names and existing ids."""
    return _run_dimension_merge(Dataset(spark, data_dir), CARGO)


def lookup_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the four foreign keys of every staged row; unmatched keys are null."""
    dataset = Dataset(spark, data_dir)
    return look_up_foreign_keys(dataset.read(STAGING), dataset.dimensions()).selectExpr(
        *SHIPMENT_KEY,
        *LINEAGE_COLUMNS,
        "wagon_id",
        "sender_id",
        "consignee_id",
        "cargo_id"
    )


def best_shipment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged report of each shipment that a load would use as the fact merge source."""
    dataset = Dataset(spark, data_dir)
    best_reports_df = select_best_reports(dataset.read(STAGING), dataset.dimensions())
    return best_reports_df.selectExpr(*exclude_columns(FACT.columns, "id"))


def upsert_shipment_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the best staged report of each shipment into the fact table."""
    return _run_fact_merge(Dataset(spark, data_dir), NEWER_WINS_KEEPING_SENDER)


def upsert_fact_null_keys_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into the fact table with SQL null semantics: a key containing a null never matches."""
    return _run_fact_merge(Dataset(spark, data_dir), NEWER_WINS_NULL_KEYS_DISTINCT)


def denormalize_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every fact row to the current values of its four dimensions."""
    dataset = Dataset(spark, data_dir)
    denormalized_df = denormalize(dataset.read(FACT), dataset.dimensions())
    return denormalized_df.selectExpr(
        "id AS fact_id", *exclude_columns(MART.columns, "id")
    )


def merge_shipment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and updated fact rows into the mart and return the mart."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(*WAREHOUSE_TABLES)
    load.merge_mart(warehouse)
    return with_stored_id(dataset, warehouse, MART)


def refresh_stale_mart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the mart rows with stale dimension values and return the updated rows."""
    return repair.refresh_mart(Dataset(spark, data_dir).working_copy(*WAREHOUSE_TABLES))


def collapse_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the dimension and fact tables and return the fact table."""
    warehouse = Dataset(spark, data_dir).working_copy(*DIMENSION_TABLES, FACT)
    repair.deduplicate_star(warehouse)
    return warehouse.read(FACT)


def with_stored_id(dataset: Dataset, warehouse: Warehouse, table: Table) -> DataFrame:
    """Add ``stored_id`` to a merged table: the row's id in the dataset, or null if it was inserted.

    Merges preserve existing ids and assign higher ones to new rows, so no join is needed.
    """
    max_stored_id = dataset.read(table).select(F.max("id")).scalar()
    stored_id = when(col("id") <= max_stored_id, col("id")).alias("stored_id")
    return warehouse.read(table).select("id", stored_id, expr("* EXCEPT (id)"))


def _build_loaded_warehouse(dataset: Dataset, *seed_tables: Table) -> Warehouse:
    warehouse = dataset.working_copy(*seed_tables)
    with refusal_logged():
        load.load_warehouse(dataset.read(STAGING), warehouse)
    return warehouse


def _run_dimension_merge(dataset: Dataset, dimension: Dimension) -> DataFrame:
    warehouse = dataset.working_copy(dimension.table)
    with warehouse.draft() as transaction:
        load.merge_dimension(transaction, dimension, dataset.read(STAGING))
    return with_stored_id(dataset, warehouse, dimension.table)


def _run_fact_merge(dataset: Dataset, rule: MergeRule) -> DataFrame:
    warehouse = dataset.working_copy(*DIMENSION_TABLES, FACT)
    with warehouse.draft() as transaction:
        load.merge_fact(transaction, dataset.read(STAGING), rule)
    return with_stored_id(dataset, warehouse, FACT)
