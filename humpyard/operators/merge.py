"""Join-based upserts: classify source rows and apply updates to the target table.

The source has one row per key. The target (``stored``) may contain duplicate keys; each such row
is evaluated independently and keeps its id. Rows are never deleted.

A full outer join would send all target rows for a key to one task and shuffle every target
column. Instead, the target is first aggregated to one narrow row per key and file. Updates are
then joined on key and file, so a task gets no more duplicates of a key than one file contains.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from humpyard.functions.keys import columns_equal
from humpyard.model import exclude_columns


@dataclass(frozen=True)
class MergeRule:
    """SQL conditions for when a source row (``new``) updates a matching target row (``old``).

    ``replaces`` is evaluated per target row. ``replaces_any`` is evaluated per key and must be true
    whenever any target row for that key is updated. In it, ``old`` exposes ``stored_load``, the
    key's earliest load time, and the aggregates in ``summary``.
    """

    replaces: str
    replaces_any: str
    summary: tuple[str, ...] = ()
    nulls_equal: bool = True


NEWER_WINS = MergeRule(
    "old.load_dttm < new.load_dttm", "old.stored_load < new.load_dttm"
)

# SQL unique constraint semantics: a key containing a null never matches, so every run inserts it.
NEWER_WINS_NULL_KEYS_DISTINCT = replace(NEWER_WINS, nulls_equal=False)

NEWER_WINS_KEEPING_SENDER = MergeRule(
    replaces=f"{NEWER_WINS.replaces} AND (new.sender_id IS NOT NULL OR old.sender_id IS NULL)",
    replaces_any="if(new.sender_id IS NULL, old.unresolved_load, old.stored_load) < new.load_dttm",
    summary=("min(load_dttm) FILTER (WHERE sender_id IS NULL) AS unresolved_load",),
)


def classify_changes(
    stored: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    rule: MergeRule = NEWER_WINS,
    per: Sequence[str] = (),
) -> DataFrame:
    """Add ``stored_rows``, ``stored_load`` and ``change_type`` (insert, update or skip).

    ``per`` lists extra grouping columns of ``stored``; each source row is classified once per
    matching group.
    """
    agg_exprs = (
        "count(*) AS stored_rows",
        "min(load_dttm) AS stored_load",
        *rule.summary,
    )
    # Force a sort-merge join: Spark underestimates the size of a few compressed columns and would
    # broadcast millions of keys.
    key_stats_df = stored.groupBy(*key, *per).agg(*map(expr, agg_exprs)).hint("merge")
    join_condition = expr(columns_equal("new", "old", key, rule.nulls_equal))
    return (
        source.alias("new")
        .join(key_stats_df.alias("old"), join_condition, "left")
        .selectExpr(
            "new.*",
            *(f"old.{name}" for name in per),
            "coalesce(old.stored_rows, 0) AS stored_rows",
            "old.stored_load",
            f"""CASE
                WHEN old.stored_rows IS NULL THEN 'insert'
                WHEN {rule.replaces_any} THEN 'update'
                ELSE 'skip'
            END AS change_type""",
        )
    )


def apply_updates(
    stored: DataFrame,
    updates_df: DataFrame,
    key: Sequence[str],
    rule: MergeRule = NEWER_WINS,
) -> DataFrame:
    """Return all target rows with matching updates applied, preserving their ids and keys."""
    join_condition = (
        f"{columns_equal('old', 'new', key, rule.nulls_equal)} AND ({rule.replaces})"
    )
    merged_exprs = (
        f"if(new.load_dttm IS NULL, old.{name}, new.{name}) AS {name}"
        for name in exclude_columns(stored.columns, "id", *key)
    )
    return (
        stored.alias("old")
        .join(updates_df.alias("new"), expr(join_condition), "left")
        .selectExpr(*(f"old.{name}" for name in ("id", *key)), *merged_exprs)
    )
