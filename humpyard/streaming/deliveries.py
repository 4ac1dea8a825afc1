"""Streaming ingestion of source files into staging and the data mart."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from humpyard.functions.calendar import utc_now
from humpyard.model import FILE_OUTCOMES, STAGING_LIMITS, WAREHOUSE_LIMITS
from humpyard.plans.ingest import stage_unseen_files
from humpyard.plans.load import load_new_staging
from humpyard.sources.inbox import is_pack, open_inbox
from humpyard.sources.warehouse import Warehouse
from humpyard.streaming.arrivals import read_pack_stream, read_tick_stream
from humpyard.streaming.runner import start_foreach_batch


def stream_to_staging(
    inbox: str, warehouse: Warehouse, progress: str, every: str | None = None
) -> StreamingQuery:
    """Stage each new file exactly once, from a directory of either raw files or packs."""
    return _watch_inbox(inbox, warehouse, stage_batch, progress, every)


def stream_to_mart(
    inbox: str, warehouse: Warehouse, progress: str, every: str | None = None
) -> StreamingQuery:
    """Stage new files and publish the dimension, fact and mart tables after each micro-batch."""
    return _watch_inbox(inbox, warehouse, load_batch, progress, every)


def stage_batch(
    files: DataFrame,
    inbox: str,
    warehouse: Warehouse,
    limits: Mapping[str, int] = STAGING_LIMITS,
) -> None:
    """Stage the files that have no recorded outcome, so replaying a batch is idempotent.

    Load timestamps use the current time, but are never earlier than a previously assigned one.
    """
    with warehouse.draft() as draft:
        outcomes_df = draft.read(FILE_OUTCOMES)
        (last_load_time,) = outcomes_df.select(F.max("load_dttm")).first()
        run_time = max(utc_now(), last_load_time or datetime.min)
        stage_unseen_files(draft, files, outcomes_df, inbox, run_time, limits)


def load_batch(files: DataFrame, inbox: str, warehouse: Warehouse) -> None:
    """Stage and load a batch. Files over warehouse limits fail early, so the stream continues."""
    stage_batch(files, inbox, warehouse, WAREHOUSE_LIMITS)
    load_new_staging(warehouse)


def _watch_inbox(
    inbox: str,
    warehouse: Warehouse,
    batch_fn: Callable[[DataFrame, str, Warehouse], None],
    progress: str,
    every: str | None,
) -> StreamingQuery:
    spark = warehouse.spark

    def process_packed_files(files: DataFrame) -> None:
        batch_fn(files, inbox, warehouse)

    def poll_inbox(_: DataFrame | None = None) -> None:
        batch_fn(open_inbox(spark, inbox), inbox, warehouse)

    if is_pack(inbox):
        return start_foreach_batch(
            read_pack_stream(spark, inbox), process_packed_files, progress, every
        )
    # Spark's file source misses some input files (see ``sources.inbox``), so poll the directory
    # once at startup and then on every trigger.
    poll_inbox()
    return start_foreach_batch(read_tick_stream(spark), poll_inbox, progress, every)
