"""Detect and redact credentials using only built-in Spark functions.

Each rule runs only on the candidate texts selected by a trigram index, so that many rules cost
little more than one. A rule without a required trigram runs on every text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from humpyard.llm.rows import row_key, unique_column_name
from humpyard.llm.trigrams import (
    MATCH_ALL,
    build_inverted_index,
    search,
    build_trigram_query,
)
from humpyard.scratch import Scratch


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    ``pattern`` must behave the same in Java and Python and never match the empty string. The secret
    is capture group ``group``, which must end where the match ends. Non-overlapping matches are
    found from left to right, then those whose secret is shorter than ``min_length`` are dropped.
    The reported span covers the secret, or the entire match if ``whole_match`` is set.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Documented formats of common tokens and keys.
FORMAT_RULES = (
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
)

RULES = GENERIC_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return one row per secret, with columns ``doc_id``, ``kind``, ``start`` and ``end``.

    Offsets are zero-based and counted in code points. Secrets of different kinds may overlap. Null
    and empty texts produce no rows. Rows with the same id and text are deduplicated, null ids are
    preserved, and other columns are ignored.
    """
    return _find_secret_spans(docs, rules).select("doc_id", "kind", "start", "end")


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret, or run of adjacent or overlapping secrets, with ``marker``.

    All rows and columns are preserved. If there is an ``n_chars`` column, it is recomputed for
    redacted texts. Rows without secrets are unchanged, including null texts and duplicate rows.
    """
    key_col, ranges_col, bytes_col = (
        unique_column_name(docs, name) for name in ("row_key", "cuts", "content")
    )
    ranges_df = Scratch(docs.sparkSession).keep(
        _compute_clean_ranges(_find_secret_spans(docs, rules)).toDF(key_col, ranges_col)
    )
    df = docs.withColumn(key_col, row_key()).join(ranges_df, key_col, "left")
    has_secrets = col(ranges_col).isNotNull()
    extract_range_sql = (
        f"c -> string(substring({bytes_col}, int(c.since + 1), int(c.until - c.since)))"
    )
    redacted = concat_ws(
        marker,
        expr(f"transform({ranges_col}.clean, {extract_range_sql})"),
        expr(f"string(substring({bytes_col}, int({ranges_col}.rest + 1)))"),
    )
    df = df.withColumn(bytes_col, when(has_secrets, col("text").cast("binary")))
    df = df.withColumn("text", when(has_secrets, redacted).otherwise(col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        df = df.withColumn(
            "n_chars", when(has_secrets, length).otherwise(col("n_chars"))
        )
    return df.drop(key_col, ranges_col, bytes_col)


def _compute_clean_ranges(spans_df: DataFrame) -> DataFrame:
    """Return each text's ``clean`` byte ranges before secrets and its tail offset (``rest``)."""
    preceding_frame = (
        "ORDER BY first_byte ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    clean_ranges = expr(
        "array_sort(collect_list(struct(coalesce(covered, 0) AS since, first_byte AS until)) "
        "FILTER (WHERE covered IS NULL OR covered < first_byte))"
    )
    return (
        spans_df.selectExpr(
            "*",
            f"max(end_byte) OVER (PARTITION BY row_key {preceding_frame}) AS covered",
        )
        .groupBy("row_key")
        .agg(struct(clean_ranges.alias("clean"), F.max("end_byte").alias("rest")))
    )


def _find_secret_spans(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Locate secrets by a running sum of lengths, as Spark returns matches without offsets."""
    running_window = (
        "OVER (PARTITION BY row_key, kind ORDER BY number ROWS UNBOUNDED PRECEDING)"
    )
    return (
        _with_candidate_kinds(docs, rules)
        .select("doc_id", "row_key", inline(concat(*map(_matches, rules))))
        .distinct()
        .selectExpr(
            "*",
            f"sum(step) {running_window} AS end",
            f"sum(step_bytes) {running_window} AS end_byte",
        )
        .filter("long_enough")
        .selectExpr("*", "end - size AS start", "end_byte - size_bytes AS first_byte")
    )


def _with_candidate_kinds(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return the texts that are candidates for any rule, with the ``kinds`` of those rules."""
    texts_df = docs.select("doc_id", row_key().alias("row_key"), "text")
    queries = {rule.kind: build_trigram_query(rule.pattern) for rule in rules}
    if not rules or len(queries) < len(rules):
        raise ValueError("give at least one rule, and each rule a kind of its own")
    indexed_queries = {
        kind: query for kind, query in queries.items() if query != MATCH_ALL
    }
    unindexed_kinds = lit(
        [kind for kind in queries if kind not in indexed_queries]
    ).cast("array<string>")
    if not indexed_queries:
        return texts_df.withColumn("kinds", unindexed_kinds)
    trigrams = {
        trigram
        for query in indexed_queries.values()
        for clause in query
        for trigram in clause
    }
    candidates_df = Scratch(docs.sparkSession).keep(
        search(build_inverted_index(texts_df, trigrams), indexed_queries)
    )
    joined_df = texts_df.join(
        candidates_df, "row_key", "inner" if indexed_queries == queries else "left"
    )
    return joined_df.withColumn(
        "kinds", coalesce(concat("names", unindexed_kinds), unindexed_kinds)
    )


def _matches(rule: SecretRule) -> Column:
    """Return a rule's matches, each with its span size and distance from the previous match end."""
    text, pattern = col("text"), lit(rule.pattern)
    parts = arrays_zip(
        split(text, pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("whole"),
        regexp_extract_all(text, pattern, rule.group).alias("secret"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        span = part.whole if rule.whole_match else part.secret
        return struct(
            lit(rule.kind).alias("kind"),
            index.alias("number"),
            (F.length(part.gap) + F.length(part.whole)).alias("step"),
            (octet_length(part.gap) + octet_length(part.whole)).alias("step_bytes"),
            F.length(span).alias("size"),
            octet_length(span).alias("size_bytes"),
            (F.length(part.secret) >= rule.min_length).alias("long_enough"),
        )

    has_match = array_contains("kinds", rule.kind) & text.rlike(rule.pattern)
    return when(has_match, transform(parts, build_match_struct)).otherwise(array())
