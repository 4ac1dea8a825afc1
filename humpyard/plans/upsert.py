"""Upsert into a stored table: detect changes, validate them and rewrite the affected files."""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, expr, lit

from humpyard.functions.keys import digest, columns_equal
from humpyard.model import DIMENSIONS, FACT, Table, exclude_columns
from humpyard.operators.combine import union_all
from humpyard.operators.merge import (
    NEWER_WINS,
    MergeRule,
    apply_updates,
    classify_changes,
)
from humpyard.operators.numbering import (
    SLOT_ID_EXPR,
    SLOT_PARTITION_EXPR,
    slot_to_row_number_sql,
)
from humpyard.operators.sieve import split_by_bloom_filter, split
from humpyard.quality.integrity import LoadRefused, dangling_keys, raise_on_violations
from humpyard.scratch import Scratch
from humpyard.session import run_concurrently
from humpyard.sources.warehouse import Transaction


class MergeCounts(NamedTuple):
    """The number of keys inserted and updated by a merge."""

    inserted: int = 0
    updated: int = 0


class _ChangeSummary(NamedTuple):
    counts: MergeCounts
    inserts_by_partition: dict[int, int]
    files: set[str]


def with_source_file(df: DataFrame) -> DataFrame:
    """Add a ``file`` column with the path of each row's data file."""
    return df.selectExpr("*", "_metadata.file_path AS file")


def collect_file_paths(df: DataFrame) -> list[str]:
    """Collect the distinct ``file`` values, which never outnumber the files a table scan lists."""
    return df.agg(collect_set("file")).first()[0]


def upsert(
    draft: Transaction,
    table: Table,
    source: DataFrame,
    rule: MergeRule = NEWER_WINS,
    periods: Collection[str] | None = None,
    complete: Callable[[DataFrame], DataFrame] | None = None,
    journal: Table | None = None,
    from_files: bool = False,
) -> MergeCounts:
    """Merge ``source``, which has one row per key and no ids, into ``table`` within a transaction.

    Existing rows keep their ids; new rows get sequential ids and are appended. Only files that
    contain an updated row are rewritten, so merging the same source again writes nothing. In a
    table partitioned by period, the other rows of those files are copied without a shuffle. Keys
    are validated only in changed rows, so existing violations do not block a load.

    ``periods`` prunes the read to the partitions that the source covers, if known. ``complete``
    adds any columns missing from the source; ``rule`` cannot reference them. It is applied only
    to changed rows and should repartition them by period, because they are written without another
    shuffle. If any rows change, they also overwrite the ``journal`` table. A source that must be
    read several times is materialized first, unless ``from_files`` marks it as a direct file scan.
    """
    with Scratch(draft.spark) as scratch:
        target = with_source_file(draft.read(table, periods))
        classify = partial(classify_changes, key=table.key, rule=rule, per=["file"])
        if table.split_by and draft.folders(table):
            source = source if from_files else scratch.keep(source)
            # Rows that the Bloom filter rules out as matches can be classified without a shuffle.
            target, _ = split_by_bloom_filter(target, source, table.key)
            candidates, new_rows = split_by_bloom_filter(source, target, table.key)
            classified = classify(target, candidates).union(
                classify(target.filter("false"), new_rows)
            )
        else:
            classified = classify(target, source)
        labeled_changes = _filter_and_label_changes(classified)
        # Materialize each change type separately so Spark can broadcast it based on its own size.
        changes_by_type, max_id = run_concurrently(
            draft.spark,
            [
                partial(scratch.keep_apart, labeled_changes, "change_type"),
                partial(last_id, draft, table),
            ],
        )
        if not changes_by_type:
            return MergeCounts()
        all_changes = union_all(changes_by_type.values())
        summary, write_parts, unshuffled_parts = (
            _summarise_changes(table, all_changes),
            [],
            [],
        )
        unchanged = target.filter("false")
        if "insert" in changes_by_type:
            id_expr = f"{max_id}L + {slot_to_row_number_sql(summary.inserts_by_partition)} AS id"
            write_parts.append(
                changes_by_type["insert"].selectExpr(id_expr, "* EXCEPT (slot)")
            )
        if "update" in changes_by_type:
            affected, updates = (
                with_source_file(draft.read_files(table, summary.files)),
                changes_by_type["update"],
            )
            if table.split_by:
                affected, unaffected = split_by_bloom_filter(
                    affected, updates.to(table.schema), table.key
                )
                unshuffled_parts.append(unaffected)
            if complete:
                updated, unchanged = _split_updated_and_unchanged(
                    scratch, affected, updates, table.key, rule
                )
                write_parts.append(updated)
            else:
                write_parts.append(
                    apply_updates(affected, updates, (*table.key, "file"), rule)
                )
        if complete:
            write_parts, unshuffled_parts = [unchanged], [
                *unshuffled_parts,
                complete(union_all(write_parts)),
            ]
        rows = _union_table_parts(table, write_parts)
        unshuffled = (
            _union_table_parts(table, unshuffled_parts) if unshuffled_parts else None
        )
        tasks = [partial(draft.revise, table, summary.files, rows, carried=unshuffled)]
        if table.name == FACT.name:
            tasks.append(partial(_check_foreign_keys, draft, all_changes))
        if journal:
            tasks.append(
                partial(
                    draft.replace,
                    journal,
                    _deduplicate_changes(changes_by_type, journal),
                )
            )
        run_concurrently(draft.spark, tasks)
    draft.notes(table)["last_id"] = max_id + summary.counts.inserted
    return summary.counts


def last_id(draft: Transaction, table: Table) -> int:
    """Return the highest id in use.

    Orphan foreign keys count too; otherwise their fact rows could join to an unrelated new row.
    """
    if "last_id" in draft.notes(table):
        return draft.notes(table)["last_id"]
    id_columns = [(table, "id")]
    id_columns += [
        (FACT, dim.foreign_key) for dim in DIMENSIONS if dim.table.name == table.name
    ]
    max_ids = (
        draft.read(id_table).selectExpr(f"greatest(max({column}), 0)").first()[0]
        for id_table, column in id_columns
        if draft.folders(id_table)
    )
    return max(max_ids, default=0)


def _split_updated_and_unchanged(
    scratch: Scratch,
    target: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    rule: MergeRule,
) -> tuple[DataFrame, DataFrame]:
    """Return the updates with the ids of the rows they replace, and the unchanged target rows.

    Columns missing from the updates are shuffled only for unchanged rows and a few Bloom filter
    false positives.
    """
    incoming = updates.selectExpr(
        "bigint(NULL) AS id", "* EXCEPT (slot)", "true AS is_replaced"
    )
    existing = target.withColumn("is_replaced", lit(False)).to(incoming.schema)
    merged = scratch.keep(apply_updates(existing, incoming, (*key, "file"), rule))
    updated, unchanged = split(merged, "is_replaced")
    candidates, _ = split_by_bloom_filter(target, unchanged, ["id"])
    common_columns = (name for name in unchanged.columns if name in target.columns)
    join_condition = expr(columns_equal("old", "spared", common_columns))
    return updated, candidates.alias("old").join(
        unchanged.alias("spared"), join_condition, "left_semi"
    )


def _deduplicate_changes(changes: Mapping[str, DataFrame], journal: Table) -> DataFrame:
    """Return the distinct changed rows in the journal's schema.

    An update appears once per file that contains its key; inserts are already unique.
    """
    return union_all(
        (
            df.to(journal.schema).distinct()
            if change_type == "update"
            else df.to(journal.schema)
        )
        for change_type, df in changes.items()
    )


def _union_table_parts(table: Table, parts: Sequence[DataFrame]) -> DataFrame:
    return union_all(part.selectExpr(*table.columns) for part in parts)


def _filter_and_label_changes(classified: DataFrame) -> DataFrame:
    """Drop skipped rows and give each insert a ``slot`` from which its id is derived."""
    return classified.filter("change_type <> 'skip'").selectExpr(
        "* EXCEPT (stored_rows, stored_load)",
        f"if(change_type = 'insert', {SLOT_ID_EXPR}, NULL) AS slot",
    )


def _summarise_changes(table: Table, changes: DataFrame) -> _ChangeSummary:
    """Count the changes and list the affected files. Reject the load on duplicate keys."""
    min_partition_expr = f"min({SLOT_PARTITION_EXPR}) AS partition"
    key_aggregates = (
        "count(*) AS copies",
        min_partition_expr,
        "collect_set(file) AS files",
    )
    partition_stats = (
        changes.groupBy(expr(digest(table.key)).alias("key_digest"))
        .agg(*map(expr, key_aggregates))
        .selectExpr("*", "posexplode_outer(files) AS (place, file)")
        .groupBy("partition")
        .agg(
            expr("count_if(coalesce(place, 0) = 0) AS keys"),
            expr("count_if(copies > greatest(size(files), 1)) AS repeated"),
            expr("collect_set(file) AS files"),
        )
        .collect()
    )
    if any(row.repeated for row in partition_stats):
        raise LoadRefused(f"there are repeated keys among the rows for {table.name}")
    insert_counts = {row.partition: row["keys"] for row in partition_stats}
    update_count = insert_counts.pop(
        None, 0
    )  # Updates have no slot, so their partition is null
    return _ChangeSummary(
        counts=MergeCounts(sum(insert_counts.values()), update_count),
        inserts_by_partition=insert_counts,
        files={file for row in partition_stats for file in row.files},
    )


def _check_foreign_keys(draft: Transaction, changes: DataFrame) -> None:
    orphans = dangling_keys(changes.withColumnRenamed("slot", "id"), draft.dimensions())
    raise_on_violations(orphans.drop("first_fact_id"), "dangling foreign keys")
