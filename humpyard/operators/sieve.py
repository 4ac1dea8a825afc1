"""Bloom filter prefiltering to avoid shuffling wide rows when only a few are relevant.

The keys of interest are added to a bounded-size Bloom filter, which is broadcast. All rows with
those keys are flagged, along with some false positives that callers resolve with an exact join or
aggregation. Rows with equal keys get the same flag, and nulls compare equal. Beyond roughly ten
million keys the false positive rate rises, which increases shuffle volume but does not affect
results. If broadcast joins are disabled for the session, all rows are flagged.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit

# The low bits of a key's hash select a filter word, and the high bits select four bits within it.
WORDS = 2**20
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(key_hash, {n}) & 63))" for n in range(40, 64, 6)
)


def flag_possible_matches(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str], name: str
) -> DataFrame:
    """Add the boolean column ``name``, which is false only if the key is not in ``keys_df``.

    The key columns must have the same types on both sides.
    """
    return flag_possible_hash_matches(
        rows, keys_df.selectExpr(key_hash(key)), key, name
    )


def flag_possible_duplicates(
    rows: DataFrame, key: Sequence[str], name: str
) -> DataFrame:
    """Add the boolean column ``name``, which is false only if the row's key is unique."""
    counts_df = rows.selectExpr(key_hash(key)).groupBy("key_hash").count()
    return flag_possible_hash_matches(rows, counts_df.filter("count > 1"), key, name)


def flag_possible_hash_matches(
    rows: DataFrame, hashes_df: DataFrame, key: Sequence[str], name: str
) -> DataFrame:
    """Like ``flag_possible_matches``, but ``hashes_df`` needs only a precomputed ``key_hash``."""
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return rows.withColumn(name, lit(True))
    word_index = expr(f"key_hash & {WORDS - 1}")
    bloom_filter_df = hashes_df.groupBy(word_index.alias("sieve_word")).agg(
        expr(f"bit_or({_BLOOM_MASK_EXPR}) AS sieve_bits")
    )
    return (
        rows.selectExpr("*", key_hash(key))
        .join(broadcast(bloom_filter_df), word_index == col("sieve_word"), "left")
        .selectExpr(
            "* EXCEPT (key_hash, sieve_word, sieve_bits)",
            f"coalesce((({_BLOOM_MASK_EXPR}) & ~sieve_bits) = 0, false) AS {name}",
        )
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches in ``keys_df`` and definite non-matches."""
    return split(flag_possible_matches(rows, keys_df, key, "is_wanted"), "is_wanted")


def split(flagged_df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split rows by the boolean column ``name`` into (true, false) DataFrames, dropping it."""
    return flagged_df.filter(name).drop(name), flagged_df.filter(f"NOT {name}").drop(
        name
    )


def drop_exact_duplicates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like ``rows.distinct()``, but skip the shuffle for rows whose ``key`` is definitely unique."""
    possible_duplicates_df, unique_df = split(
        flag_possible_duplicates(rows, key, "is_repeated"), "is_repeated"
    )
    return unique_df.union(possible_duplicates_df.distinct())


def key_hash(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)}) AS key_hash"
