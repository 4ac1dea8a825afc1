"""Queries that replay the dataset through the streaming jobs, in batches and across restarts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from humpyard.model import (
    DIMENSION_TABLES,
    DISTINCT_REPORTS,
    FACT,
    MART,
    SENDER,
    SHIPMENT_KEY,
    STAGING,
    Table,
)
from humpyard.operators.combine import join_null_safe
from humpyard.queries.warehouse import with_stored_id
from humpyard.sources.dataset import Dataset
from humpyard.sources.inbox import PACK_SCHEMA
from humpyard.sources.warehouse import Warehouse
from humpyard.streaming import deliveries, reports
from humpyard.streaming.arrivals import read_report_stream
from humpyard.streaming.replay import replay
from humpyard.streaming.runner import start_foreach_batch


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered files into staging and return the staging table."""
    return _run_file_stream(
        Dataset(spark, data_dir), deliveries.stream_to_staging
    ).read(STAGING)


def stream_files_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the files into the mart and return each row with its source report and file counts."""
    snapshot = _run_file_stream(
        Dataset(spark, data_dir), deliveries.stream_to_mart
    ).current()
    counts_df = (
        snapshot.read(STAGING)
        .groupBy(*SHIPMENT_KEY)
        .agg(
            count("*").alias("reports"),
            count_distinct("source_file_name").alias("files"),
        )
        .hint(
            "merge"
        )  # Sort-merge join: one row per shipment, far larger than file sizes suggest
    )
    return join_null_safe(
        snapshot.read(MART), counts_df, SHIPMENT_KEY, "reports", "files"
    ).selectExpr(
        *SHIPMENT_KEY,
        "reports",
        "files AS report_files",
        "arrival_date",
        "wagon_km",
        "load_dttm"
    )


def stream_dedup_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staging as a stream and return the deduplicated reports."""
    dataset = Dataset(spark, data_dir)
    return _run_report_stream(dataset, reports.append_first_seen).read(DISTINCT_REPORTS)


def stream_upsert_sender_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staging as a stream and return the upserted sender dimension."""
    dataset = Dataset(spark, data_dir)
    process_batch = partial(reports.update_dimension, dimension=SENDER)
    return with_stored_id(
        dataset, _run_report_stream(dataset, process_batch, SENDER.table), SENDER.table
    )


def stream_upsert_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact table by streaming staging and looking up keys in the dataset's dimensions."""
    dataset = Dataset(spark, data_dir)
    return _run_report_stream(dataset, reports.update_fact, *DIMENSION_TABLES).read(
        FACT
    )


def stream_monthly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay staging as a stream and return the running monthly traffic aggregates."""
    warehouse = _run_report_stream(
        Dataset(spark, data_dir), reports.update_monthly_traffic
    )
    return warehouse.read(reports.MONTHLY_TRAFFIC).drop("with_distance")


def _run_file_stream(
    dataset: Dataset, start_query: Callable[..., StreamingQuery]
) -> Warehouse:
    warehouse = dataset.working_copy()
    files_df = dataset.spark.read.schema(PACK_SCHEMA).parquet(dataset.inbox)
    replay(
        files_df,
        lambda input_dir, checkpoint_dir: start_query(
            input_dir, warehouse, checkpoint_dir
        ),
    )
    return warehouse


def _run_report_stream(
    dataset: Dataset, process_batch: Callable[..., None], *seed_tables: Table
) -> Warehouse:
    warehouse = dataset.working_copy(*seed_tables)

    def start_query(input_dir: str, checkpoint_dir: str) -> StreamingQuery:
        stream_df = read_report_stream(dataset.spark, input_dir)
        return start_foreach_batch(
            stream_df, partial(process_batch, warehouse=warehouse), checkpoint_dir
        )

    replay(dataset.read(STAGING), start_query)
    return warehouse
