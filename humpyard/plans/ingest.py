"""Ingest inbox files into staging. Each file is staged atomically, and bad files do not fail the run.

A run commits the staged rows, file outcomes and load log entries in one transaction. The commit
marks accepted files as processed; failed files are retried by the next run. Pending files are
detected by name and modification time, so the content of a processed file is not read again.
The inbox itself is never modified.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from humpyard.functions.calendar import add_microseconds
from humpyard.model import (
    FILE_OUTCOMES,
    LOAD_LOG,
    PROCESSED_FILES,
    STAGING,
    STAGING_LIMITS,
)
from humpyard.operators.casting import cast_cells
from humpyard.operators.combine import ROWS_PER_BUCKET, join_null_safe
from humpyard.operators.dedup import first_per_key
from humpyard.operators.numbering import add_row_numbers
from humpyard.plans.load import LoadReport, load_new_staging
from humpyard.scratch import Scratch, checkpoint
from humpyard.session import run_concurrently
from humpyard.sources.deliveries import read_deliveries, log_failed_files
from humpyard.sources.inbox import (
    FILE_IDENTITY,
    select_listed_files,
    compute_fingerprints,
    get_file_metadata,
    open_inbox,
)
from humpyard.sources.warehouse import Transaction, Warehouse


def deliver_to_mart(
    folder: str,
    warehouse: Warehouse,
    run_time: datetime,
    before: datetime | None = None,
) -> LoadReport:
    """Run the full pipeline: stage the folder's new files, then load all pending staged rows."""
    ingest_folder(folder, warehouse, run_time, before)
    return load_new_staging(warehouse)


def ingest_folder(
    folder: str,
    warehouse: Warehouse,
    run_time: datetime,
    before: datetime | None = None,
) -> DataFrame:
    """Stage the files that no earlier run has accepted, and return their outcomes.

    Changed content under a processed name counts as new, as does a copy under a new name. If
    ``before`` is given, files modified at or after that time are ignored.
    """
    files = open_inbox(warehouse.spark, folder)
    if before is not None:
        files = files.filter(f"modified_at < TIMESTAMP_NTZ '{before.isoformat()}'")
    with warehouse.draft() as draft:
        accepted_outcomes = draft.read(FILE_OUTCOMES).filter("error IS NULL")
        return stage_unseen_files(draft, files, accepted_outcomes, folder, run_time)


def stage_unseen_files(
    draft: Transaction,
    files: DataFrame,
    known_outcomes: DataFrame,
    source: str,
    run_time: datetime,
    limits: Mapping[str, int] = STAGING_LIMITS,
) -> DataFrame:
    """Stage files whose name and content hash are not in ``known_outcomes`` (``FILE_OUTCOMES`` rows).

    A known file with a new modification time but unchanged content is hashed only once. Its new
    time is then recorded as an outcome with a null load time.
    """
    with Scratch(draft.spark) as scratch:
        pending = _add_file_ordinals(files)
        if has_history := bool(draft.folders(FILE_OUTCOMES)):
            is_unmodified = expr(
                "now.file_path = known.file_path AND now.modified_at = known.modified_at"
                " AND coalesce(now.file_size = known.file_size, true)"
            )
            pending = pending.alias("now").join(
                known_outcomes.alias("known"), is_unmodified, "left_anti"
            )
        pending = scratch.keep(
            compute_fingerprints(select_listed_files(files, scratch.keep(pending)))
        )
        if has_history:
            touched_files = pending.join(
                known_outcomes, ["file_path", "message_id"], "left_semi"
            )
            if not touched_files.isEmpty():
                draft.append(
                    FILE_OUTCOMES,
                    _carry_forward_outcomes(touched_files, known_outcomes),
                )
                pending = scratch.keep(
                    pending.join(touched_files, list(FILE_IDENTITY), "left_anti")
                )
        return _stage_selected_files(draft, files, pending, source, run_time, limits)


def ingest_new_content(
    folder: str, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Stage only files whose content hash is not in the processed-files ledger, regardless of name.

    Returns each file's ``message_id`` (its SHA-256), its ``decision`` (seen, new, or copy of an
    earlier file in this run), whether it was ``recorded`` in the ledger, and its ``staged_rows``.
    """
    files = open_inbox(warehouse.spark, folder)
    with warehouse.draft() as draft, Scratch(draft.spark) as scratch:
        fingerprints = scratch.keep(
            compute_fingerprints(
                select_listed_files(files, scratch.keep(_add_file_ordinals(files)))
            )
        )
        decisions = checkpoint(
            _classify_files(fingerprints, draft.read(PROCESSED_FILES))
        )
        new_files = fingerprints.join(
            decisions.filter("decision = 'new'"), "file_path", "left_semi"
        )
        accepted = _stage_selected_files(
            draft, files, scratch.keep(new_files), folder, run_time
        ).filter("error IS NULL")
    return decisions.join(
        accepted.select("file_path", "staged_rows"), "file_path", "left"
    ).selectExpr(
        *decisions.columns,
        "staged_rows IS NOT NULL AS recorded",
        "coalesce(staged_rows, 0) AS staged_rows",
    )


def retry_failed(folder: str, warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Retry the files whose latest load log entry is a failure.

    Returns each such file's previous ``failed_attempts``, its ``outcome`` (success, failed, or
    missing from the folder) and its ``staged_rows``.
    """
    files = open_inbox(warehouse.spark, folder)
    with warehouse.draft() as draft, Scratch(draft.spark) as scratch:
        failed_files = checkpoint(
            draft.read(LOAD_LOG)
            .filter("file_name IS NOT NULL")
            .groupBy(expr("file_name AS file_path"))
            .agg(
                expr("count_if(status = 'failed') AS failed_attempts"),
                expr("max_by(status, struct(load_ts, log_id)) AS latest_status"),
            )
            .filter("latest_status = 'failed'")
        )
        retry_files = scratch.keep(
            _add_file_ordinals(files).join(failed_files, "file_path", "left_semi")
        )
        retry_files = scratch.keep(
            compute_fingerprints(select_listed_files(files, retry_files))
        )
        outcomes = _stage_selected_files(draft, files, retry_files, folder, run_time)
    return failed_files.join(outcomes, "file_path", "left").selectExpr(
        "file_path AS file_name",
        "failed_attempts",
        """CASE
            WHEN load_dttm IS NULL THEN 'missing' WHEN error IS NULL THEN 'success' ELSE 'failed'
        END AS outcome""",
        "coalesce(staged_rows, 0) AS staged_rows",
    )


def _add_file_ordinals(files: DataFrame) -> DataFrame:
    """Return the deduplicated file listing with ``ordinal``, each file's position by name."""
    listing = get_file_metadata(files)
    version_key = ["file_path", "modified_at"]
    if "pack" in listing.columns:
        listing = first_per_key(listing, version_key, ["pack", "pack_row"])
    return add_row_numbers(listing, version_key, "ordinal")


def _carry_forward_outcomes(
    touched_files: DataFrame, known_outcomes: DataFrame
) -> DataFrame:
    """Build outcomes with zero staged rows, keeping the error if the content was never accepted."""
    errors = known_outcomes.groupBy("file_path", "message_id").agg(
        expr("if(count(error) = count(*), min(error), NULL) AS error")
    )
    return touched_files.join(errors, ["file_path", "message_id"]).withColumn(
        "staged_rows", lit(0)
    )


def _stage_selected_files(
    draft: Transaction,
    files: DataFrame,
    fingerprints: DataFrame,
    source: str,
    run_time: datetime,
    limits: Mapping[str, int] = STAGING_LIMITS,
) -> DataFrame:
    """Parse and cast the files in ``fingerprints``, stage the valid ones and log every outcome.

    A file's load time is ``run_time`` plus its ordinal in microseconds, so when two files report
    the same shipment, the name that sorts last takes precedence. Returns the files'
    ``FILE_OUTCOMES`` rows.
    """
    if fingerprints.isEmpty():
        return _read_new_outcomes(draft)
    with Scratch(draft.spark) as scratch:
        typed_rows = scratch.keep(
            _read_typed_rows(select_listed_files(files, fingerprints), limits)
        )
        outcomes = _summarize_file_outcomes(typed_rows).join(
            fingerprints, list(FILE_IDENTITY)
        )
        outcomes = add_row_numbers(outcomes, ["ordinal"], "entry")
        outcomes = outcomes.withColumn(
            "load_dttm", add_microseconds(run_time, "ordinal")
        )
        run_concurrently(
            draft.spark,
            [
                lambda: _append_accepted(draft, typed_rows, outcomes),
                lambda: _append_log(draft, outcomes, source),
                lambda: _append_ledger(draft, outcomes),
                lambda: log_failed_files(outcomes),
            ],
        )
    return _read_new_outcomes(draft)


def _read_typed_rows(files: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    raw_rows = read_deliveries(files).selectExpr("*", "file_path AS source_file_name")
    first_cell_error = """if(size(faults) = 0, NULL, concat(
        'row ', row_no, ', ', faults[0].column_name, ': ', faults[0].reason
    ))"""
    return cast_cells(raw_rows, limits).selectExpr(
        "* EXCEPT (error, faults)", f"coalesce(error, {first_cell_error}) AS error"
    )


def _summarize_file_outcomes(typed_rows: DataFrame) -> DataFrame:
    return typed_rows.groupBy(*FILE_IDENTITY).agg(
        expr("if(count(error) = 0, count(row_no), 0) AS staged_rows"),
        expr(
            "min_by(error, coalesce(row_no, 0)) FILTER (WHERE error IS NOT NULL) AS error"
        ),
    )


def _read_new_outcomes(draft: Transaction) -> DataFrame:
    return draft.read(FILE_OUTCOMES, since=draft.number - 1).filter(
        "load_dttm IS NOT NULL"
    )


def _append_accepted(
    draft: Transaction, typed_rows: DataFrame, outcomes: DataFrame
) -> None:
    # Reading the outcomes back from Parquet gives Spark their size, so it broadcasts them if small.
    # Otherwise, bucketing the join keeps a very large file from causing skew.
    draft.append(FILE_OUTCOMES, outcomes)
    buckets_expr = f"explode(sequence(0, staged_rows DIV {ROWS_PER_BUCKET})) AS lot"
    accepted = _read_new_outcomes(draft).filter("error IS NULL")
    accepted = accepted.selectExpr(*FILE_IDENTITY, "load_dttm", buckets_expr)
    rows = typed_rows.filter("row_no IS NOT NULL").selectExpr(
        "*", f"row_no DIV {ROWS_PER_BUCKET} AS lot"
    )
    draft.append(STAGING, rows.join(accepted, [*FILE_IDENTITY, "lot"]))


def _append_log(draft: Transaction, outcomes: DataFrame, source: str) -> None:
    (last_id,) = draft.read(LOAD_LOG).selectExpr("greatest(max(log_id), 0)").first()
    entries = outcomes.selectExpr(
        f"{last_id} + entry AS log_id",
        "load_dttm AS load_ts",
        f"'{STAGING.layer}.{STAGING.name}' AS target_table",
        "file_path AS file_name",
        "staged_rows AS rows_inserted",
        "if(error IS NULL, 'success', 'failed') AS status",
        "error AS error_message",
    )
    draft.append(LOAD_LOG, entries.withColumn("source_table", lit(source)))


def _append_ledger(draft: Transaction, outcomes: DataFrame) -> None:
    unique_files = first_per_key(
        outcomes.filter("error IS NULL"), ["message_id"], ["ordinal"]
    )
    entries = unique_files.filter("message_id IS NOT NULL").selectExpr(
        "message_id", "file_path AS filename", "file_size", "load_dttm AS processed_at"
    )
    ledger = draft.read(PROCESSED_FILES)
    draft.append(PROCESSED_FILES, entries.join(ledger, "message_id", "left_anti"))


def _classify_files(fingerprints: DataFrame, ledger: DataFrame) -> DataFrame:
    status_by_hash = (
        fingerprints.selectExpr("message_id", "file_path", "false AS seen")
        .union(ledger.selectExpr("message_id", "NULL", "true"))
        .groupBy("message_id")
        .agg(F.min("file_path").alias("first_path"), F.max("seen").alias("seen"))
    )
    return join_null_safe(
        fingerprints, status_by_hash, ["message_id"], "first_path", "seen"
    ).selectExpr(
        "file_path",
        "message_id",
        "file_size",
        "CASE WHEN seen THEN 'seen' WHEN file_path = first_path THEN 'new' ELSE 'copy' END"
        " AS decision",
    )
