"""Staging-layer jobs: cast parsed sheets, deduplicate reports and extract dimension candidates."""

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from humpyard.model import (
    BAD_CELLS,
    DIMENSIONS,
    NUMBERED_REPORTS,
    QUARANTINE,
    STAGING,
    Dimension,
)
from humpyard.operators.casting import cast_cells
from humpyard.operators.dedup import find_new_rows
from humpyard.operators.numbering import add_row_numbers
from humpyard.operators.star import get_dimension_candidates
from humpyard.scratch import Scratch
from humpyard.session import run_concurrently
from humpyard.sources.warehouse import Transaction, Warehouse


class StagedSheets(NamedTuple):
    """The typed rows written to staging, including ``row_id``, and the cell validation errors."""

    accepted: DataFrame
    bad_cells: DataFrame


def stage_sheets(
    sheet_rows: DataFrame, warehouse: Warehouse, load_time: datetime
) -> StagedSheets:
    """Stage already parsed rows, quarantining every file that contains an invalid cell.

    Each row is written either to staging (typed) or to quarantine (unchanged). All invalid cells
    are also recorded, so the sender can correct a file in a single pass.
    """
    with warehouse.draft() as draft:
        cell_errors = cast_cells(sheet_rows).selectExpr(
            "row_id", "source_file_name", "inline(faults)"
        )
        draft.append(BAD_CELLS, cell_errors)
        bad_cells = draft.read(BAD_CELLS, since=draft.number - 1)
        rejected_files = bad_cells.select("source_file_name").distinct()
        valid_rows = sheet_rows.join(rejected_files, "source_file_name", "left_anti")
        rejected_rows = sheet_rows.join(rejected_files, "source_file_name", "left_semi")
        accepted = cast_cells(valid_rows).selectExpr(
            "* EXCEPT (faults)", f"TIMESTAMP_NTZ '{load_time.isoformat()}' AS load_dttm"
        )
        run_concurrently(
            draft.spark,
            [
                partial(draft.append, STAGING, accepted),
                partial(draft.append, QUARANTINE, rejected_rows),
            ],
        )
    return StagedSheets(accepted, bad_cells)


def append_distinct_reports(reports: DataFrame, warehouse: Warehouse) -> None:
    """Add new reports to the deduplicated reports table and renumber it, ordered by all columns.

    Lineage columns are part of the comparison, so the same report from two files is kept twice.
    If there are no new reports, the table is neither sorted nor rewritten.
    """
    with warehouse.draft() as draft, Scratch(draft.spark) as scratch:
        existing = draft.read(NUMBERED_REPORTS).drop("stg_id")
        new_reports = scratch.keep(find_new_rows(reports.to(STAGING.schema), existing))
        if not new_reports.isEmpty():
            order = [asc_nulls_last(name) for name in STAGING.columns]
            draft.replace(
                NUMBERED_REPORTS,
                add_row_numbers(existing.union(new_reports), order, "stg_id"),
            )


def refresh_candidates(reports: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite the four candidate tables with every dimension row version and its source file."""
    with warehouse.draft() as draft:
        run_concurrently(
            draft.spark,
            [
                partial(_refresh_candidate_table, draft, dim, reports)
                for dim in DIMENSIONS
            ],
        )


def _refresh_candidate_table(
    draft: Transaction, dimension: Dimension, reports: DataFrame
) -> None:
    candidates = get_dimension_candidates(reports, dimension)
    draft.replace(dimension.candidates, add_row_numbers(candidates, (), "id"))
