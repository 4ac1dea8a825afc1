"""Micro-batch jobs that incrementally update tables from a stream of staged reports.

Each job takes a batch and a warehouse; run it with ``runner.start_foreach_batch``. Apart from newly
assigned IDs, the final tables are independent of batch boundaries and batch order.

This needs more state than a batch load, because two reports that tie on ``load_dttm`` may arrive in
different micro-batches. The merges therefore store tiebreak state in extra Parquet columns that are
not part of the declared schema. Rows written or rewritten by a batch job lack these columns and
fall back to the batch merge rules. A fact row stores only the hash of its report; the full report
is looked up in ``STREAMED_REPORTS`` when needed to break a tie.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import BinaryType, BooleanType, DataType

from humpyard.functions.calendar import shipment_month
from humpyard.functions.keys import digest, columns_equal, sorts_before
from humpyard.functions.measures import rollup_aggregates
from humpyard.model import (
    BIGINT,
    DATE,
    DISTINCT_REPORTS,
    FACT,
    FACT_CHANGES,
    SHIPMENT_KEY,
    SHIPMENT_VERSION_KEY,
    STAGING,
    TIMESTAMP,
    TOTAL_TONNES,
    Dimension,
    Table,
    build_schema,
)
from humpyard.operators.combine import join_null_safe
from humpyard.operators.dedup import find_new_rows
from humpyard.operators.merge import NEWER_WINS, NEWER_WINS_KEEPING_SENDER, MergeRule
from humpyard.operators.sieve import key_hash, split_by_bloom_filter
from humpyard.operators.star import (
    REPORT_TIEBREAK_COLUMNS,
    select_best_reports,
    get_latest_dimension_rows,
)
from humpyard.plans.upsert import collect_file_paths, upsert, with_source_file
from humpyard.scratch import Scratch
from humpyard.sources.warehouse import Warehouse

STREAMED_REPORTS = Table(
    "staging", "streamed_reports", build_schema(*STAGING.columns, report=BinaryType())
)
CURRENT_SHIPMENTS = Table(
    "staging",
    "current_shipments",
    build_schema(*SHIPMENT_KEY, "load_dttm", "wagon_km", arrived=BooleanType()),
    SHIPMENT_KEY,
    split_by="shipment_date",
)
MONTHLY_TRAFFIC = Table(
    "mart",
    "monthly_traffic",
    build_schema(
        shipment_month=DATE,
        shipments=BIGINT,
        arrived=BIGINT,
        volume=TOTAL_TONNES,
        tariff=BIGINT,
        wagon_km=BIGINT,
        with_distance=BIGINT,
    ),
)


def append_first_seen(batch: DataFrame, warehouse: Warehouse) -> None:
    """Append new rows to ``DISTINCT_REPORTS``, deduplicating against its full history.

    Duplicates share a load timestamp, so only the partitions for the batch's load dates are read.
    """
    with warehouse.draft() as draft:
        if load_dates := draft.periods_of(DISTINCT_REPORTS, batch):
            existing_df = draft.read(DISTINCT_REPORTS, load_dates)
            draft.append(
                DISTINCT_REPORTS, find_new_rows(batch.to(STAGING.schema), existing_df)
            )


def update_dimension(
    batch: DataFrame, warehouse: Warehouse, dimension: Dimension
) -> None:
    """Upsert a batch into a dimension. On a tie, only rows the stream wrote can be replaced."""
    tiebreak_cols = (*dimension.attributes, "source_file_name")
    rule = _build_stream_merge_rule(
        NEWER_WINS,
        _newer_or_tiebreak_sql(sorts_before("new", "old", tiebreak_cols)),
        *tiebreak_cols,
    )
    source_df = get_latest_dimension_rows(batch, dimension).selectExpr(
        "*", "true AS streamed"
    )
    with warehouse.draft() as draft:
        upsert(draft, _with_tie_state(dimension.table), source_df, rule)


def update_fact(batch: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a batch into the fact table, keeping each shipment's top-ranked report so far."""
    update_condition = f"""if(
        isnull(new.sender_id) = isnull(old.sender_id),
        {_newer_or_tiebreak_sql("array_contains(new.beats, old.report) IS TRUE")},
        isnull(old.sender_id)
    )"""
    rule = _build_stream_merge_rule(
        NEWER_WINS_KEEPING_SENDER, update_condition, "sender_id", "report"
    )
    table = _with_tie_state(FACT, report=BinaryType())
    batch = batch.to(STAGING.schema).selectExpr(
        "*", f"{digest(STAGING.columns)} AS report"
    )
    with warehouse.draft() as draft, Scratch(draft.spark) as scratch:
        partitions = draft.periods_of(FACT, batch)
        ties_df = scratch.keep(_find_tied_reports(batch, draft.read(table, partitions)))
        tie_winners_df = scratch.keep(
            _resolve_ties(ties_df, batch, draft.read(STREAMED_REPORTS))
        )
        source_df = join_null_safe(
            select_best_reports(batch, draft.dimensions()),
            tie_winners_df,
            ["report"],
            "beats",
        )
        source_df = source_df.selectExpr(
            *FACT_CHANGES.columns, "report", "beats", "true AS streamed"
        )
        if any(upsert(draft, table, source_df, rule, partitions)):
            draft.append(STREAMED_REPORTS, batch)


def update_monthly_traffic(batch: DataFrame, warehouse: Warehouse) -> None:
    """Apply the batch's deltas to the ``MONTHLY_TRAFFIC`` aggregates.

    ``CURRENT_SHIPMENTS`` stores each shipment's latest state, so a shipment is counted once no
    matter how often it is reported. Both tables are committed together.
    """
    with warehouse.draft() as draft, Scratch(draft.spark) as scratch:
        existing_df = draft.read(
            CURRENT_SHIPMENTS, draft.periods_of(CURRENT_SHIPMENTS, batch)
        )
        changes_df = scratch.keep(
            _find_changed_shipments(batch, with_source_file(existing_df))
        )
        if changes_df.isEmpty():
            return
        output_df = changes_df.to(CURRENT_SHIPMENTS.schema)
        if affected_files := collect_file_paths(changes_df):
            join_condition = expr(columns_equal("old", "new", SHIPMENT_KEY))
            affected_df = draft.read_files(CURRENT_SHIPMENTS, affected_files).alias(
                "old"
            )
            output_df = output_df.union(
                affected_df.join(output_df.alias("new"), join_condition, "left_anti")
            )
        draft.revise(CURRENT_SHIPMENTS, affected_files, output_df)
        monthly_df = (
            _compute_traffic_deltas(changes_df)
            .unionByName(draft.read(MONTHLY_TRAFFIC))
            .groupBy("shipment_month")
            .agg(
                *rollup_aggregates(),
                *(F.sum(c).alias(c) for c in ("arrived", "with_distance")),
            )
            .withColumn("wagon_km", expr("if(with_distance > 0, wagon_km, NULL)"))
        )
        draft.replace(MONTHLY_TRAFFIC, monthly_df)


def _find_tied_reports(batch: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Pair each batch ``report`` with every stored ``rival`` of the same shipment and load time."""
    version_hash = key_hash(SHIPMENT_VERSION_KEY)
    candidates_df, _ = split_by_bloom_filter(existing_df, batch, SHIPMENT_VERSION_KEY)
    stored_reports_df = candidates_df.selectExpr(
        version_hash, "load_dttm", "report AS rival"
    ).distinct()
    pairs_df = batch.selectExpr(version_hash, "report").join(
        stored_reports_df.hint("merge"), "key_hash"
    )
    return pairs_df.filter("report <> rival").drop("key_hash").distinct()


def _resolve_ties(
    ties_df: DataFrame, batch: DataFrame, history_df: DataFrame
) -> DataFrame:
    """For each tied ``report``, collect into ``beats`` the stored reports that it sorts before."""
    time_range = ties_df.selectExpr(
        "string(min(load_dttm))", "string(max(load_dttm))"
    ).first()
    history_df = history_df.filter(
        col("load_dttm").between(*(lit(t).cast(TIMESTAMP) for t in time_range))
    )
    new_df, _ = split_by_bloom_filter(batch, ties_df, ["report"])
    old_df, _ = split_by_bloom_filter(
        history_df, ties_df.selectExpr("rival AS report"), ["report"]
    )
    return (
        ties_df.alias("tie")
        .join(new_df.distinct().alias("new"), expr("tie.report = new.report"))
        .join(old_df.distinct().alias("old"), expr("tie.rival = old.report"))
        .filter(sorts_before("new", "old", REPORT_TIEBREAK_COLUMNS))
        .groupBy("tie.report")
        .agg(collect_set("rival").alias("beats"))
    )


def _find_changed_shipments(batch: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return new or changed shipments with their previous state (``was``) and its data ``file``."""
    latest_df = batch.groupBy(*SHIPMENT_KEY).agg(
        expr("max(struct(load_dttm, wagon_km)) AS distance"),
        expr("max(struct(load_dttm, arrival_date IS NOT NULL AS arrived)) AS arrival"),
    )
    state_sql = "struct(load_dttm, wagon_km, arrived)"
    existing_df = existing_df.selectExpr("*", f"{state_sql} AS was")
    return (
        join_null_safe(latest_df, existing_df, SHIPMENT_KEY, "was", "file")
        .selectExpr(
            "* EXCEPT (distance, arrival)",
            "greatest(distance.load_dttm, was.load_dttm) AS load_dttm",
            "greatest(distance, struct(was.load_dttm, was.wagon_km)).wagon_km AS wagon_km",
            "greatest(arrival, struct(was.load_dttm, was.arrived)).arrived AS arrived",
        )
        .filter(f"NOT was <=> {state_sql}")
    )


def _compute_traffic_deltas(changes_df: DataFrame) -> DataFrame:
    return changes_df.withColumn("shipment_month", shipment_month()).selectExpr(
        "shipment_month",
        "bigint(was IS NULL) AS shipments",
        "int(arrived) - coalesce(int(was.arrived), 0) AS arrived",
        "if(was IS NULL, volume, NULL) AS volume",
        "if(was IS NULL, tariff, NULL) AS tariff",
        "coalesce(wagon_km, 0) - coalesce(was.wagon_km, 0) AS wagon_km",
        "int(wagon_km IS NOT NULL) - int(was.wagon_km IS NOT NULL) AS with_distance",
    )


def _build_stream_merge_rule(
    batch_rule: MergeRule, update_condition: str, *compare_cols: str
) -> MergeRule:
    """Build a rule using ``update_condition`` for streamed rows and ``batch_rule`` for the rest.

    The stream writes the same report to all duplicates of a key, so the version set stays small.
    """
    versions_sql = f"collect_set(struct(load_dttm, {', '.join(compare_cols)})) FILTER (WHERE streamed)"
    return MergeRule(
        replaces=f"if(old.streamed, {update_condition}, {batch_rule.replaces})",
        replaces_any=f"exists(old.versions, old -> {update_condition})"
        f" OR (old.from_batch AND {batch_rule.replaces_any})",
        summary=(
            *batch_rule.summary,
            f"{versions_sql} AS versions",
            "bool_or(streamed IS NULL) AS from_batch",
        ),
    )


def _newer_or_tiebreak_sql(tiebreak_condition: str) -> str:
    return f"if(old.load_dttm = new.load_dttm, {tiebreak_condition}, old.load_dttm < new.load_dttm)"


def _with_tie_state(table: Table, **extra_fields: DataType) -> Table:
    schema = build_schema(*table.columns, **extra_fields, streamed=BooleanType())
    return replace(table, schema=schema)
