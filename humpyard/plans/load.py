"""Load staged reports into the dimensions, the fact table and the denormalized mart.

A load commits twice: first the dimensions and the fact table together, then the mart. Both steps
are idempotent, so a load that is interrupted at any point can be recovered by rerunning it.
"""

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, expr, lit

from humpyard.model import (
    DIMENSIONS,
    EXCLUDED_DELIVERIES,
    FACT,
    FACT_CHANGES,
    LINEAGE_COLUMNS,
    LOAD_BATCH,
    MART,
    SHIPMENT_KEY,
    SHIPMENT_VERSION_KEY,
    STAGING,
    TIMESTAMP,
    Dimension,
    Table,
    exclude_columns,
)
from humpyard.operators.merge import NEWER_WINS_KEEPING_SENDER, MergeRule
from humpyard.operators.sieve import drop_exact_duplicates, split_by_bloom_filter
from humpyard.operators.star import (
    select_best_reports,
    denormalize,
    get_latest_facts,
    get_latest_dimension_rows,
)
from humpyard.plans.upsert import MergeCounts, upsert
from humpyard.quality.integrity import (
    HAS_OVERLONG_REGION,
    find_overlong_regions,
    raise_on_violations,
)
from humpyard.session import run_concurrently
from humpyard.sources.warehouse import Transaction, Edition, Warehouse

LoadReport = dict[str, MergeCounts]

# Key of the high-water mark: the last edition whose staged rows have all been loaded.
STAGING_LOADED = "staging_loaded"

log = logging.getLogger(__name__)


def load_warehouse(reports: DataFrame, warehouse: Warehouse) -> LoadReport:
    """Merge staged reports into all six tables and return the merge counts per table.

    Late-arriving reports are accepted, older data never overwrites newer and nothing is deleted.
    Raises ``LoadRefused`` without committing if a region exceeds the warehouse length limit.
    """
    load_report = load_star(reports, warehouse) | {MART.name: merge_mart(warehouse)}
    log.info("loaded %s: %s", warehouse.location, load_report)
    return load_report


def load_new_staging(warehouse: Warehouse, skip_misfits: bool = False) -> LoadReport:
    """Incrementally load the rows added to the warehouse's staging table since the last load.

    Rejected rows stay pending, so they also fail the next load. Set ``skip_misfits`` to add the
    deliveries containing them to ``EXCLUDED_DELIVERIES``, which every load skips in full. A mart
    that lags behind the fact table is brought up to date even if there are no new rows.
    """
    edition = warehouse.current()
    last_loaded_edition = edition.marks.get(STAGING_LOADED, 0)
    if not edition.folders(STAGING, since=last_loaded_edition):
        mart_counts = merge_mart(warehouse)
        return {MART.name: mart_counts} if any(mart_counts) else {}
    reports = edition.read(STAGING, since=last_loaded_edition)
    if skip_misfits:
        invalid_reports = filter_excluded_reports(reports, edition).filter(
            HAS_OVERLONG_REGION
        )
        reports_to_exclude = reports.join(
            invalid_reports.select(*LINEAGE_COLUMNS).distinct(),
            list(LINEAGE_COLUMNS),
            "left_semi",
        )
        with warehouse.draft() as draft:
            exclude_deliveries(
                draft, reports_to_exclude, "a region is too long for the warehouse"
            )
    load_report = load_warehouse(reports, warehouse)
    with warehouse.draft() as draft:
        draft.marks[STAGING_LOADED] = edition.number
    return load_report


def exclude_deliveries(draft: Transaction, reports: DataFrame, reason: str) -> None:
    """Exclude the deliveries containing these reports from future loads, recording the reason."""
    deliveries = reports.groupBy(*LINEAGE_COLUMNS).agg(count("*").alias("reports"))
    draft.append(EXCLUDED_DELIVERIES, deliveries.withColumn("reason", lit(reason)))


def filter_excluded_reports(reports: DataFrame, edition: Edition) -> DataFrame:
    if not edition.folders(EXCLUDED_DELIVERIES):
        return reports
    included_reports = reports.join(
        edition.read(EXCLUDED_DELIVERIES), list(LINEAGE_COLUMNS), "left_anti"
    )
    return included_reports.selectExpr(*reports.columns)


def load_star(reports: DataFrame, warehouse: Warehouse) -> LoadReport:
    """Drop exact duplicates, then merge the dimensions and the fact table (step one of a load)."""
    with warehouse.draft() as draft:
        reports = filter_excluded_reports(reports, draft)
        periods, report_count = _validate_reports(draft, reports)
        batch = drop_exact_duplicates(reports.to(STAGING.schema), SHIPMENT_VERSION_KEY)
        # Duplicates cannot affect a dimension, so these merges run concurrently with deduplication.
        _, *dimension_counts = run_concurrently(
            draft.spark,
            [
                partial(draft.replace, LOAD_BATCH, batch),
                *(partial(merge_dimension, draft, dim, reports) for dim in DIMENSIONS),
            ],
        )
        load_report = {
            dim.table.name: counts for dim, counts in zip(DIMENSIONS, dimension_counts)
        }
        candidates = _prune_unchanged_shipments(
            draft, FACT, draft.read(LOAD_BATCH), periods
        )
        return load_report | {
            FACT.name: merge_fact(
                draft, candidates, periods=periods, expected=report_count
            )
        }


def merge_dimension(
    draft: Transaction, dimension: Dimension, reports: DataFrame
) -> MergeCounts:
    """Upsert one dimension using the latest report for each business key."""
    return upsert(draft, dimension.table, get_latest_dimension_rows(reports, dimension))


def merge_fact(
    draft: Transaction,
    reports: DataFrame,
    rule: MergeRule = NEWER_WINS_KEEPING_SENDER,
    periods: Collection[str] | None = None,
    expected: int | None = None,
) -> MergeCounts:
    """Upsert the best report per shipment, resolving foreign keys against the draft's dimensions.

    If the mart was in sync with the fact table, changed rows are written to ``FACT_CHANGES`` for
    the mart merge. ``periods`` is passed to ``upsert``, and ``expected`` (the expected report
    count) to ``select_best_reports``.
    """
    best_reports = select_best_reports(reports, draft.dimensions(), expected)
    source = best_reports.selectExpr(*exclude_columns(FACT.columns, "id"))
    last_merged_edition = draft.notes(MART).get("fact_edition")
    mart_in_sync = last_merged_edition and not draft.folders(
        FACT, since=last_merged_edition
    )
    change_log = FACT_CHANGES if mart_in_sync else None
    counts = upsert(draft, FACT, source, rule, periods, journal=change_log)
    if mart_in_sync and any(counts):
        draft.notes(FACT)["changes_since"] = last_merged_edition
    return counts


def merge_mart(warehouse: Warehouse) -> MergeCounts:
    """Upsert new and updated fact rows into the mart (step two of a load).

    After a routine load, only the rows in the change log are merged. A mart that lags further is
    compared with all fact files written since it was last in sync. Mart rows keep the dimension
    values they were written with; use ``repair.refresh_mart`` to update them.
    """
    with warehouse.draft() as draft:
        last_merged_edition = draft.notes(MART).get("fact_edition", 0)
        periods = {
            folder.period for folder in draft.folders(FACT, since=last_merged_edition)
        }
        if not periods:
            return MergeCounts()
        periods = None if None in periods else periods
        if (
            has_change_log := draft.notes(FACT).get("changes_since")
            == last_merged_edition
        ):
            facts = draft.read(FACT_CHANGES)
        else:
            facts = _prune_unchanged_shipments(
                draft, MART, draft.read(FACT, since=last_merged_edition), periods
            )
            facts = get_latest_facts(facts)
        counts = upsert(
            draft,
            MART,
            facts.drop("id", "source_file_name"),
            periods=periods,
            from_files=has_change_log,
            complete=partial(
                denormalize, dimensions=draft.dimensions(), period=draft.period(MART)
            ),
        )
        draft.notes(MART)["fact_edition"] = draft.number
        return counts


def _prune_unchanged_shipments(
    draft: Transaction, table: Table, rows: DataFrame, periods: Collection[str] | None
) -> DataFrame:
    """Return the rows that may change ``table``, filtering out most unchanged shipments.

    A shipment is unchanged if it is already stored and none of its ``rows`` is newer than any
    stored copy. A shipment's rows are kept or dropped together. A row newer than the table's
    latest load time always counts as a change, so only the other rows are shuffled for comparison
    with their stored copies.
    """
    if not any(folder.may_hold(periods) for folder in draft.folders(table)):
        return rows
    existing = draft.read(table, periods)
    max_load_time = lit(existing.selectExpr("string(max(load_dttm))").first()[0]).cast(
        TIMESTAMP
    )
    is_older = coalesce(col("load_dttm") <= max_load_time, lit(False))
    older_rows = rows.filter(is_older)
    newer_rows = rows.filter(~is_older)
    if older_rows.isEmpty():
        return rows
    existing, _ = split_by_bloom_filter(existing, older_rows, SHIPMENT_KEY)
    changed_keys = (
        older_rows.selectExpr(*SHIPMENT_KEY, "load_dttm AS offered", "NULL AS stored")
        .union(existing.selectExpr(*SHIPMENT_KEY, "NULL", "load_dttm"))
        .groupBy(*SHIPMENT_KEY)
        .agg(F.max("offered").alias("offered"), F.min("stored").alias("stored"))
        .filter("stored IS NULL OR stored < offered")
        .select(*SHIPMENT_KEY)
        .union(newer_rows.select(*SHIPMENT_KEY))
    )
    return split_by_bloom_filter(rows, changed_keys, SHIPMENT_KEY)[0]


def _validate_reports(draft: Transaction, reports: DataFrame) -> tuple[list[str], int]:
    """Return the reports' periods and row count, raising if a region exceeds the length limit."""
    periods, report_count, overlong_count = reports.agg(
        collect_set(draft.period(FACT)),
        count("*"),
        expr(f"count_if({HAS_OVERLONG_REGION})"),
    ).first()
    if overlong_count:
        raise_on_violations(
            find_overlong_regions(reports, *LINEAGE_COLUMNS),
            f"{overlong_count} reports have a long region",
        )
    return periods, report_count
