"""Roll back deliveries that were loaded by mistake."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from humpyard.model import (
    DIMENSION_TABLES,
    DIMENSIONS,
    FACT,
    LINEAGE_COLUMNS,
    MART,
    STAGING,
    WITHDRAWN_REPORTS,
    Table,
)
from humpyard.operators.combine import join_null_safe, union_all
from humpyard.operators.star import (
    select_best_reports,
    denormalize,
    get_latest_dimension_rows,
)
from humpyard.plans.load import (
    STAGING_LOADED,
    exclude_deliveries,
    filter_excluded_reports,
)
from humpyard.plans.upsert import collect_file_paths, last_id, with_source_file
from humpyard.quality.integrity import raise_on_violations
from humpyard.scratch import Scratch
from humpyard.session import run_concurrently
from humpyard.sources.warehouse import Transaction, Warehouse


def withdraw_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Rebuild the warehouse to match an initial load without the files in ``source_file_name``.

    Their reports move from staging to ``WITHDRAWN_REPORTS`` and are excluded from later loads from
    any source. Removing a dimension value can change the lookups of any other shipment, so all six
    tables are rebuilt from the remaining reports. Retained rows keep their ids, and all changes
    are committed atomically. Files that are not currently in staging are ignored.

    Raises ``LoadRefused`` if the warehouse has rows whose lineage is not in its own staging.
    """
    with warehouse.draft() as draft, Scratch(draft.spark) as scratch:
        file_names = scratch.keep(files.select("source_file_name").distinct())
        withdrawn = draft.read(STAGING).join(
            file_names, "source_file_name", "left_semi"
        )
        if withdrawn.isEmpty():
            return
        watermark = draft.marks.get(STAGING_LOADED, 0)
        loaded_reports = _read_loaded_reports(draft, watermark)
        lineage = union_all(
            draft.read(table).select(*LINEAGE_COLUMNS)
            for table in (*DIMENSION_TABLES, FACT)
        )
        unmatched_lineage = lineage.distinct().subtract(
            loaded_reports.select(*LINEAGE_COLUMNS).distinct()
        )
        raise_on_violations(
            unmatched_lineage, "staging lacks the history of some stored rows"
        )

        draft.append(WITHDRAWN_REPORTS, withdrawn)
        exclude_deliveries(
            draft, draft.read(WITHDRAWN_REPORTS, since=draft.number - 1), "withdrawn"
        )
        # Rewrite pending and loaded rows separately so each stays on its side of the watermark.
        for since, version in ((watermark, draft.number), (0, watermark)):
            staged = with_source_file(draft.read(STAGING, since=since))
            if affected_files := collect_file_paths(
                staged.join(file_names, "source_file_name", "left_semi")
            ):
                remaining = draft.read_files(STAGING, affected_files).join(
                    file_names, "source_file_name", "anti"
                )
                draft.revise(STAGING, affected_files, remaining, version)

        reports = filter_excluded_reports(_read_loaded_reports(draft, watermark), draft)
        dimension_rows = {
            dim.table: get_latest_dimension_rows(reports, dim) for dim in DIMENSIONS
        }
        run_concurrently(
            draft.spark,
            [
                partial(_replace_preserving_ids, draft, *item)
                for item in dimension_rows.items()
            ],
        )
        _replace_preserving_ids(
            draft, FACT, select_best_reports(reports, draft.dimensions())
        )
        join_dimensions = partial(denormalize, dimensions=draft.dimensions())
        _replace_preserving_ids(
            draft, MART, draft.read(FACT).drop("id"), join_dimensions
        )
        draft.notes(MART)["fact_edition"] = draft.number


def _read_loaded_reports(draft: Transaction, watermark: int) -> DataFrame:
    return draft.scan(
        STAGING,
        [folder for folder in draft.folders(STAGING) if folder.edition <= watermark],
    )


def _replace_preserving_ids(
    draft: Transaction,
    table: Table,
    rows: DataFrame,
    complete: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Overwrite a table with ``rows``, whose keys must already exist in it, preserving their ids.

    Ids of deleted rows are never reused. ``complete`` adds any further columns after the id lookup.
    """
    max_id = last_id(draft, table)
    ids_by_key = draft.read(table).groupBy(*table.key).agg(F.min("id").alias("id"))
    draft.replace(table, complete(join_null_safe(rows, ids_by_key, table.key, "id")))
    draft.notes(table)["last_id"] = max_id
