"""Tests for secret detection and redaction. All credentials are fake and grant no access."""

import re
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from humpyard.llm import queries
from humpyard.llm.secret_scan import RULES, SecretRule, find_secrets, redact_secrets
from humpyard.llm.trigrams import (
    MATCH_ALL,
    build_inverted_index,
    search,
    build_trigram_query,
)
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    get_executed_plan,
    read_stored_texts,
)

HEX = "0123456789abcdef"
PLAIN_RULES = [
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", "[0-9a-f]+", min_length=16),
]


def brute_force_scan(text, rules, whole_match=False):
    spans = [
        (rule.kind, *match.span(0 if whole_match else rule.group))
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_trigram_query_contains_required_trigrams():
    assert build_trigram_query("(?i)ABcd.*(xyz|uvw)") == {
        frozenset({"abc", "bcd", "xyz"}),
        frozenset({"abc", "bcd", "uvw"}),
    }
    for pattern in ("[0-9a-f]{16,}", "(abc)?d", "abc|d", "ab.cd"):
        assert build_trigram_query(pattern) == MATCH_ALL


@pytest.mark.parametrize(
    "pattern",
    [*(rule.pattern for rule in RULES), r"a(bc|d+e)?f[gh]{2}(ijk)+é(?i:lmn)\bo*"],
)
@settings(max_examples=25, deadline=None)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII))).lower()
    assert any(
        all(trigram in text for trigram in clause)
        for clause in build_trigram_query(pattern)
    )


def test_index_search_requires_all_trigrams_of_a_clause(spark):
    texts = [("a", "é" * 511 + "TOKEN"), ("b", "tok ken"), ("c", "to"), ("d", None)]
    texts = spark.createDataFrame(texts, "row_key string, text string")
    assert values(
        search(build_inverted_index(texts), {"t": build_trigram_query("token")}),
        "row_key",
    ) == ["a"]


def test_scan_matches_brute_force_on_random_texts(spark):
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "secret",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "é🚂İ",
        "AKIA",
    ]
    fragments += [
        HEX[:9],
        "ABCDEFG",
        "ghp_" + "x" * 36,
        "s://user:made-up@host",
        "xoxb-0000000000",
    ]
    texts = ["".join(Random(n).choices(fragments, k=n % 40)) for n in range(600)]
    secrets_df = find_secrets(documents(spark, enumerate(texts)))
    assert not re.search("Python|Arrow", get_executed_plan(secrets_df))
    rules = [*PLAIN_RULES, *RULES[3:]]
    expected = [
        (doc_id, *span)
        for doc_id, text in enumerate(texts)
        for span in brute_force_scan(text, rules)
    ]
    assert values(secrets_df, *secrets_df.columns) == sorted(expected)
    assert len({kind for _, kind, *_ in expected}) == 6


def test_overlapping_secrets_are_merged_into_one_redaction(spark):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    rows = [
        (1, f'é token = "x{HEX}y" ü {HEX}'),
        *2 * [(2, f"{private_key}!")],
        (None, HEX),
        (2, "clean"),
    ]
    redacted_df = redact_secrets(
        documents(spark, rows).withColumn("n_chars", lit(-1)), marker="#"
    )
    assert values(redacted_df, "doc_id", "text", "n_chars") == [
        (1, 'é token = "#" ü #', 17),
        *2 * [(2, "#!", 2)],
        (2, "clean", -1),
        (None, "#", 1),
    ]


def test_redacts_long_text_with_many_secrets(spark):
    docs = documents(spark, [(1, f"ü {HEX}" * 30_000)])
    assert redact_secrets(docs, marker="#").first().text == "ü #" * 30_000


def test_edge_case_rows_and_empty_table_are_unchanged(spark):
    for rows in (edge_case_rows(), []):
        assert_same_rows(redact_secrets(documents(spark, rows)), documents(spark, rows))


def test_dataset_secrets_match_brute_force(spark, data_dir):
    texts = read_stored_texts(data_dir)
    rows = queries.secrets_per_document(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = brute_force_scan(texts[row.doc_id], PLAIN_RULES, whole_match=True)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert set(formatted_spans) <= set(row.spans.split(","))
        for rule in PLAIN_RULES:
            assert row[f"n_{rule.kind}"] == sum(kind == rule.kind for kind, *_ in spans)


def test_reports_whole_match_spans_per_row(spark, tmp_path):
    rows = [
        (1, f'🚂 Token = "{HEX}"'),
        (1, "AKIA" + "X" * 14),
        (2, None),
        (3, "token=short"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = queries.secrets_per_document(spark, str(tmp_path))
    assert values(result_df, "doc_id", "n_assign", "n_access", "n_hex", "spans") == [
        (1, 0, 1, 0, "access:0:18"),
        (1, 1, 0, 1, "assign:2:27,hex:11:27"),
        (2, 0, 0, 0, ""),
        (3, 0, 0, 0, ""),
    ]
    for spans, digest in values(result_df, "spans", "base_sha256"):
        assert digest == sha256(spans.encode()).hexdigest()
