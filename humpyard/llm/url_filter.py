"""Allow or block URLs with hashed rules, using only built-in Spark functions.

Matching by suffix and prefix would compare every URL with every rule. Instead, each URL is expanded
into the few *expressions* (host suffix, path prefix) that could equal a rule. These are joined to
the rules on the first four bytes of their SHA-256, and matches are confirmed on the full digest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    conv,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    sequence,
    sha2,
    substring,
    translate,
    unhex,
)

from humpyard.operators.combine import NUM_SALTS

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ROW_OVERHEAD_BYTES = 128


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    broadcast_bytes: int = 2**25,
) -> DataFrame:
    """Return page_id, host, path, rule and verdict for each input row of ``page_id`` and ``url``.

    ``rules`` has a ``host``, a ``path`` and a ``verdict`` (allow or block); rules with a null are
    ignored. A rule matches its host and all subdomains if the URL's path starts with the rule's.
    The longest rule takes precedence, with ties broken by block over allow, then by the longer
    host. If no rule matches, ``default`` applies.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A-Z lowercased,
    and the path from there to ``?``, ``#`` or the end. Both are empty for a null URL or one without
    ``://``. Duplicate rows and null ids are preserved, and other columns are ignored.

    Rule sets of up to ``broadcast_bytes`` are broadcast. Larger ones use a salted shuffle join to
    avoid skew from popular hosts.
    """
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"), "path", "verdict"
    ).dropna()
    rule_stats = rules.selectExpr(
        "collect_set(size(split(host, '[.]'))) AS labels",
        "collect_set(length(path)) AS lengths",
        f"coalesce(sum(octet_length(host || path) + {_ROW_OVERHEAD_BYTES}), 0) AS size",
        "count_if(verdict NOT IN ('allow', 'block')) AS unclear",
    ).first()
    if rule_stats.unclear:
        raise ValueError(
            f"{rule_stats.unclear} rules have a verdict other than allow or block"
        )

    url = coalesce("url", lit(""))
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host")
    path = regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path")
    urls_df = pages.groupBy("page_id", host, path).agg(count("*").alias("copies"))
    expressions_df = _expand_url_expressions(
        urls_df, rule_stats.labels, rule_stats.lengths
    )

    hashed_rules_df = _hash_rules(rules)
    join_condition = expr("prefix = rule_prefix AND startswith(digest, rule_digest)")
    if rule_stats.size <= broadcast_bytes:
        matches_df = expressions_df.join(
            broadcast(hashed_rules_df), join_condition, "left"
        )
    else:
        expressions_df = expressions_df.selectExpr(
            "*", f"pmod(hash(page_id, path), {NUM_SALTS}) AS salt"
        )
        join_keys_df = expressions_df.selectExpr(
            "prefix AS rule_prefix", "salt AS rule_salt"
        ).distinct()
        salted_rules_df = join_keys_df.join(hashed_rules_df, "rule_prefix")
        matches_df = expressions_df.join(
            salted_rules_df, join_condition & expr("salt = rule_salt"), "left"
        )
    return (
        matches_df.groupBy(*urls_df.columns)
        .agg(F.max("claim").alias("winner"))
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .withColumn("verdict", coalesce("winner.verdict", lit(default)))
        .select("page_id", "host", "path", "winner.rule", "verdict")
    )


def _expand_url_expressions(
    urls_df: DataFrame, label_counts: list[int], path_lengths: list[int]
) -> DataFrame:
    """Expand URLs into host suffixes and path prefixes, only at the sizes that occur in rules."""
    suffixes_sql = f"transform(array({_to_sql_list(label_counts)}), n -> substring_index(host, '.', -n))"
    prefixes_sql = f"transform(array({_to_sql_list(path_lengths)}), n -> left(path, n))"
    expanded_df = urls_df.selectExpr(
        "*", f"explode(array_distinct({suffixes_sql})) AS suffix"
    )
    expanded_df = expanded_df.selectExpr(
        "*", f"explode(array_distinct({prefixes_sql})) AS beginning"
    )
    expanded_df = expanded_df.select(
        *urls_df.columns, _url_digest("suffix", "beginning").alias("digest")
    )
    return expanded_df.withColumn("prefix", _digest_prefix("digest"))


def _hash_rules(rules: DataFrame) -> DataFrame:
    precedence = expr(
        "struct(length(host || path) AS size, verdict = 'block' AS blocks, "
        "length(host) AS host_size, host || path AS rule, verdict) AS claim"
    )
    hashed_df = rules.select(
        _url_digest("host", "path").alias("rule_digest"), precedence
    )
    return hashed_df.withColumn("rule_prefix", _digest_prefix("rule_digest"))


def _to_sql_list(numbers: list[int]) -> str:
    return ", ".join(map(str, sorted(numbers) or [0]))


def _ascii_lower(host: Column) -> Column:
    return translate(host, _UPPER_CASE, _UPPER_CASE.lower())


def _url_digest(host_col: str, path_col: str) -> Column:
    """Hash the host and path with SHA-256, using ``#`` as a delimiter since neither contains it."""
    return unhex(sha2(concat(host_col, lit("#"), path_col), 256))


def _digest_prefix(digest_col: str) -> Column:
    return conv(F.hex(substring(digest_col, 1, 4)), 16, 10).cast("long")
