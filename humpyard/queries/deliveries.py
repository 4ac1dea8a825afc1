"""Queries over the dataset's delivered files.

The ``read_*`` queries log every file that fails to decode. Given a new ``target`` directory, they
write the decoded rows and the failures table there instead of to scratch space.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from humpyard.model import LOAD_LOG, MART, PROCESSED_FILES, STAGING
from humpyard.operators.numbering import add_row_numbers
from humpyard.plans import ingest
from humpyard.quality.integrity import refusal_logged
from humpyard.quality.profiles import header_drift
from humpyard.scratch import Scratch, checkpoint
from humpyard.sources.dataset import Dataset
from humpyard.sources.deliveries import FORMATS, decode_files, log_failed_files
from humpyard.sources.inbox import open_inbox

# Dry runs use a fixed timestamp so that their results are reproducible.
RUN_TIME = datetime(2026, 2, 1)

log = logging.getLogger(__name__)


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending files in the inbox, numbered in load order."""
    files = _open_dataset_inbox(spark, data_dir).select(
        "file_path", "file_format", "file_size"
    )
    return add_row_numbers(checkpoint(files), ["file_path"], "ordinal")


def read_csv_deliveries(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Read all CSV deliveries into 40 string columns, mapped by each file's own header."""
    return _read_deliveries(spark, data_dir, target, "csv")


def read_xlsx_deliveries(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Read the first sheet of each XLSX delivery into 40 string columns."""
    return _read_deliveries(spark, data_dir, target, "xlsx")


def read_xlsb_deliveries(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Read the first sheet of each binary XLSB delivery into 40 string columns."""
    return _read_deliveries(spark, data_dir, target, "xlsb")


def read_all_deliveries(
    spark: SparkSession, data_dir: str, target: str = ""
) -> DataFrame:
    """Read all deliveries into 40 string columns, choosing the reader by file extension."""
    return _read_deliveries(spark, data_dir, target, *FORMATS)


def delivery_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift per delivery: headers that would be dropped and columns left empty."""
    return header_drift(_open_dataset_inbox(spark, data_dir))


def ingest_files_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox into an empty warehouse and return the staging table."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    ingest.ingest_folder(dataset.inbox, warehouse, RUN_TIME)
    return warehouse.read(STAGING)


def files_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (inbox, staging, star schema, mart) and return the mart."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy()
    with refusal_logged():
        ingest.deliver_to_mart(dataset.inbox, warehouse, RUN_TIME)
    return warehouse.read(MART).drop("id")


def write_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox and return the new load log entries, one per file."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.working_copy(LOAD_LOG)
    previous_version = warehouse.current().number
    ingest.ingest_folder(dataset.inbox, warehouse, RUN_TIME)
    return warehouse.current().read(LOAD_LOG, since=previous_version)


def skip_processed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only content not yet recorded in ``PROCESSED_FILES`` and return each file's outcome."""
    dataset = Dataset(spark, data_dir)
    return ingest.ingest_new_content(
        dataset.inbox, dataset.working_copy(PROCESSED_FILES), RUN_TIME
    )


def retry_failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the files whose last attempt failed and return each file's outcome."""
    dataset = Dataset(spark, data_dir)
    return ingest.retry_failed(dataset.inbox, dataset.working_copy(LOAD_LOG), RUN_TIME)


def _open_dataset_inbox(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_inbox(spark, Dataset(spark, data_dir).inbox)


def _read_deliveries(
    spark: SparkSession, data_dir: str, target: str, *formats: str
) -> DataFrame:
    target = target or Scratch(spark).path("decoded")
    rows, failures = decode_files(_open_dataset_inbox(spark, data_dir), target, formats)
    log_failed_files(failures)
    log.info(
        "the failed files and their reasons are also in the table %s/failures", target
    )
    return rows
