"""Deduplicate rows and select among record versions. All key comparisons are null-safe.

Every operator reduces each task's rows to one per key before the shuffle, so a skewed key costs
no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from humpyard.functions.keys import digest, latest_first_order
from humpyard.operators.sieve import (
    flag_possible_hash_matches,
    key_hash,
    split_by_bloom_filter,
    split,
)


def first_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    together: Sequence[str] = (),
) -> DataFrame:
    """Return the first row for each key, ordered by the SQL sort expressions in ``order_by``.

    ``together`` is a subset of the key columns to cluster the output by within each task.
    """
    key_sql = ", ".join(key)
    hash_input_sql = ", ".join(together or key)
    # Leading with the hash lets the sort resolve most comparisons on an 8-byte prefix.
    window = f"PARTITION BY xxhash64({hash_input_sql}), {key_sql} ORDER BY {', '.join(order_by)}"
    ranked_df = df.selectExpr("*", f"row_number() OVER ({window}) AS place_in_key")
    return ranked_df.filter("place_in_key = 1").drop("place_in_key")


def latest_per_key(
    df: DataFrame, key: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, breaking ties by ``tiebreakers`` in ascending order.

    Intended for keys with many rows. Ranking sorts a task's entire input, so each key's latest
    load time is first aggregated by key digest, and a Bloom filter drops nearly all older rows
    before ranking. ``df`` is scanned twice.
    """
    hashed_df = df.withColumn("group_hash", xxhash64(*key))
    grouped = hashed_df.groupBy("group_hash", expr(digest(key)).alias("group_digest"))
    latest_loads_df = grouped.agg(F.max("load_dttm").alias("load_dttm"))
    candidates_df, _ = split_by_bloom_filter(
        hashed_df, latest_loads_df, ["group_hash", "load_dttm"]
    )
    return first_per_key(
        candidates_df.drop("group_hash"), key, latest_first_order(*tiebreakers)
    )


def find_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``df`` that are not in ``existing_df``, comparing all columns.

    Rows are compared by digest, so both sides must have the same column types. Full rows are
    shuffled only when a new row may need deduplication. ``df`` is scanned three times.
    """
    columns = df.columns
    fingerprint_exprs = key_hash(columns), f"{digest(columns)} AS content"
    counts_df = (
        df.selectExpr(*fingerprint_exprs, "1 AS copies")
        .union(existing_df.selectExpr(*fingerprint_exprs, "0"))
        .groupBy("key_hash", "content")
        .agg(F.sum("copies").alias("copies"), expr("min(copies) = 0 AS seen"))
    )
    duplicate_hashes_df = counts_df.filter("copies + int(seen) > 1")
    candidates_df, unique_df = split(
        flag_possible_hash_matches(df, duplicate_hashes_df, columns, "is_repeat"),
        "is_repeat",
    )
    # Bloom filter false positives make some unique new rows candidates, so match all new rows.
    new_hashes_df = counts_df.filter("copies > 0 AND NOT seen")
    candidates_df, _ = split(
        flag_possible_hash_matches(candidates_df, new_hashes_df, columns, "is_new"),
        "is_new",
    )
    deduplicated_df = candidates_df.distinct().selectExpr("*", *fingerprint_exprs)
    return unique_df.union(
        deduplicated_df.join(
            new_hashes_df, ["key_hash", "content"], "left_semi"
        ).select(*columns)
    )
