"""Queries over the dataset's decoded sheets and its staging table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, struct

from humpyard.analytics import history
from humpyard.model import (
    DATE_COLUMNS,
    DIMENSIONS,
    FACT,
    NUMBERED_REPORTS,
    SENDER,
    SHEET_ROWS,
    STAGING,
)
from humpyard.operators.casting import (
    cast_cells,
    validate_files,
    normalize_nulls,
    parse_dates,
)
from humpyard.operators.combine import union_all
from humpyard.plans.staging import (
    append_distinct_reports,
    refresh_candidates,
    stage_sheets,
)
from humpyard.quality.profiles import column_profile, frequent_values
from humpyard.queries.deliveries import RUN_TIME
from humpyard.sources.dataset import Dataset


def normalize_null_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value markers in the decoded sheets with nulls."""
    return normalize_nulls(Dataset(spark, data_dir).read(SHEET_ROWS))


def parse_shipment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the four date columns of each decoded row."""
    return parse_dates(
        Dataset(spark, data_dir).read(SHEET_ROWS).select("row_id", *DATE_COLUMNS)
    )


def cast_to_staging_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the decoded sheets to the staging schema and flag whether each row's file is valid."""
    return validate_files(cast_cells(Dataset(spark, data_dir).read(SHEET_ROWS)))


def quarantine_bad_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every invalid cell that causes its file to be quarantined, with the reason."""
    dataset = Dataset(spark, data_dir)
    return stage_sheets(
        dataset.read(SHEET_ROWS), dataset.working_copy(), RUN_TIME
    ).bad_cells


def dedup_and_number_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and number the staged reports, running twice to exercise idempotency."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    for _ in range(2):
        append_distinct_reports(dataset.read(STAGING), warehouse)
    return warehouse.read(NUMBERED_REPORTS)


def refresh_dimension_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dimension candidates and count rows and business keys per dimension and file."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    refresh_candidates(dataset.read(STAGING), warehouse)
    snapshot = warehouse.current()
    return union_all(
        snapshot.read(dimension.candidates)
        .groupBy(lit(dimension.name).alias("dimension"), "source_file_name")
        .agg(
            count("*").alias("candidates"),
            count_distinct(struct(*dimension.key)).alias("business_keys"),
        )
        for dimension in DIMENSIONS
    )


def latest_shipment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged report and the report count for each shipment."""
    return history.get_latest_reports(Dataset(spark, data_dir).read(STAGING))


def classify_shipment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each staged shipment as an insert, update or skip against the fact table."""
    dataset = Dataset(spark, data_dir)
    return history.preview_pending_changes(dataset.read(STAGING), dataset.read(FACT))


def sender_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each sender's station code, railway and region."""
    return history.build_attribute_history(
        Dataset(spark, data_dir).read(STAGING), SENDER
    )


def late_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the lag from dispatch to the first and last report by shipment month."""
    return history.reporting_lag(Dataset(spark, data_dir).read(STAGING))


def profile_staging_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null count, cardinality, skew and length of every staged business column."""
    return column_profile(Dataset(spark, data_dir).read(STAGING))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders, receivers, payers, operators and stations in at least 0.5% of staged rows."""
    return frequent_values(Dataset(spark, data_dir).read(STAGING))
