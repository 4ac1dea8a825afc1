"""Data quality and reconciliation queries over the dataset's tables."""

from pyspark.sql import DataFrame, SparkSession

from humpyard.model import (
    CONSIGNEE,
    FACT,
    LOAD_LOG,
    MART,
    PROCESSED_FILES,
    SENDER,
    SHEET_ROWS,
    STAGING,
    WAGON,
    WAREHOUSE_TABLES,
)
from humpyard.operators.combine import union_all
from humpyard.quality import integrity, reconciliation
from humpyard.sources.dataset import Dataset

TABLES_WITH_RULES = (
    SHEET_ROWS,
    STAGING,
    WAGON.table,
    SENDER.table,
    CONSIGNEE.table,
    FACT,
    MART,
    LOAD_LOG,
    PROCESSED_FILES,
)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate business keys in the dimension, fact and mart tables."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        integrity.repeated_keys(table, dataset.read(table))
        for table in WAREHOUSE_TABLES
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table's foreign keys that have no matching dimension row."""
    dataset = Dataset(spark, data_dir)
    return integrity.dangling_keys(dataset.read(FACT), dataset.dimensions())


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the length, not-null and allowed-value rules per table and column."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        integrity.count_domain_violations(table, dataset.read(table))
        for table in TABLES_WITH_RULES
    )


def reconcile_fact_and_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipments that differ between the fact table and the mart."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.compare_fact_to_mart(dataset.read(FACT), dataset.read(MART))


def reconcile_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check staged files against the load log for unlogged or duplicate loads and wrong counts."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.compare_staging_to_load_log(
        dataset.read(STAGING), dataset.read(LOAD_LOG)
    )


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the staged rows and tonnage affected by failed or ambiguous dimension lookups."""
    dataset = Dataset(spark, data_dir)
    return reconciliation.summarize_lookup_misses(
        dataset.read(STAGING), dataset.dimensions()
    )


def double_counted_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shipments double-counted in the fact table due to a volume or tariff correction."""
    return reconciliation.find_double_counted_shipments(
        Dataset(spark, data_dir).read(FACT)
    )
