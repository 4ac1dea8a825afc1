"""Tests for piecewise fuzzy hashing and similarity scoring."""

from itertools import pairwise
from math import ceil

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from xxhash import xxh3_64_intdigest

from humpyard.llm.fuzzy_hash import (
    edit_distance,
    fuzzy_hash,
    fuzzy_similarity,
    match_text,
)
from tests.helpers import values
from tests.llm.corpus import documents, edge_case_rows, generate_text

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def reference_signature(text, block_size, target_length):
    window, boundaries = 0, []
    for end, byte in enumerate(text, 1):
        window = window >> 8 | byte << 48
        if window * 0x9E3779B97F4A7C15 % 2**64 >= 2**64 - 2**64 // block_size:
            boundaries.append(end)
    chunks = [
        text[start:end]
        for start, end in pairwise([0, *boundaries, len(text)])
        if start < end
    ]
    raw_signature = "".join(
        ALPHABET[xxh3_64_intdigest(chunk, block_size) % 64] for chunk in chunks
    )
    signature, pos = "", 0
    while pos < len(raw_signature):
        patterns = (raw_signature[pos : pos + size] for size in range(1, 65))
        pattern = next(
            (p for p in patterns if raw_signature.startswith(p * 6, pos)),
            raw_signature[pos],
        )
        start, repeats = pos, 0
        while raw_signature.startswith(pattern, pos):
            pos, repeats = pos + len(pattern), repeats + 1
        max_repeats = max(
            5,
            ceil(
                target_length
                * sum(map(len, chunks[start:pos]))
                / (len(text) * len(pattern))
            ),
        )
        signature += (
            pattern * max_repeats + ALPHABET[repeats % 64]
            if max_repeats < repeats
            else raw_signature[start:pos]
        )
    return signature


def score_pairs(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    left_hash = fuzzy_hash(pairs_df.one)
    right_hash = fuzzy_hash(pairs_df.other)
    rows = pairs_df.select(
        right_hash,
        fuzzy_similarity(left_hash, right_hash),
        match_text(left_hash, pairs_df.other),
    ).collect()
    assert all(row[:2] == row[2] for row in rows)
    return [score for _, score, _ in rows]


def test_edge_case_fingerprints_match_reference_implementation(spark):
    docs = documents(spark, [*edge_case_rows(), (1, "x"), (2, "ab" * 5000)])
    rows = values(docs.withColumn("hash", fuzzy_hash(col("text"))), "text", "hash")
    assert len(rows) == docs.count()
    for text, fingerprint in rows:
        block_size, fine, coarse = fingerprint.split(":")
        content = (text or "").encode()
        assert fine == reference_signature(content, int(block_size), 64)
        assert coarse == reference_signature(content, 2 * int(block_size), 32)
        assert text or fingerprint == "3::"


def test_similarity_decreases_with_edit_size(spark):
    text = generate_text(1, 600)
    other_text = generate_text(2, 600)
    variants = [
        text,
        "a new beginning " + text,
        text[:2200] + other_text[:2200],
        other_text,
    ]
    identical, inserted, half_replaced, unrelated = score_pairs(
        spark, [(text, variant) for variant in variants]
    )
    assert 1 == identical > inserted > 0.85 > half_replaced > 0.3 > unrelated == 0


def test_only_adjacent_block_sizes_are_compared(spark):
    text = generate_text(5, 4000)
    half_score, tenth_score = score_pairs(
        spark, [(text, text[: len(text) // divisor]) for divisor in (2, 10)]
    )
    assert half_score > 0.5 and tenth_score == 0


def test_long_text_suffix_affects_score_and_null_equals_empty(spark):
    text = generate_text(6, 60_000)
    appended_score, empty_score = score_pairs(
        spark, [(text, text + " and more"), (None, "")]
    )
    assert appended_score < empty_score == 1


def test_second_half_affects_score_after_many_repeated_lines(spark):
    # Each synthetic line is long enough to contain a chunk boundary, which recurs on every repeat.
    texts = [f"{generate_text(seed, 100)}\n" * 80 for seed in range(20)]
    halves = [text[: len(text) // 2] for text in texts]
    variants_a, variants_b = (
        [half + generate_text(seed, 6000)[: len(half)] for half in halves]
        for seed in (21, 22)
    )
    for scores in score_pairs(spark, [*zip(texts, variants_a)]), score_pairs(
        spark, [*zip(variants_a, variants_b)]
    ):
        assert max(scores) < 0.85 and 0.4 < sorted(scores)[len(scores) // 2] < 0.7


def test_repetitive_text_has_short_fingerprint_sensitive_to_repeat_count(spark):
    docs = documents(spark, [(n, "a made-up line\n" * n) for n in (100_000, 100_001)])
    (first_hash,), (second_hash,) = docs.select(fuzzy_hash(col("text"))).collect()
    assert first_hash != second_hash and max(len(first_hash), len(second_hash)) < 128


def test_handles_empty_table_and_null_fingerprint(spark):
    assert documents(spark, []).select(fuzzy_hash(col("text"))).collect() == []
    similarity = fuzzy_similarity(lit("3::"), lit(None).cast("string"))
    assert spark.range(1).select(similarity).first()[0] is None


@given(st.text("abc", max_size=70), st.text("abc", max_size=70))
def test_edit_distance_matches_dynamic_programming_reference(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                prev_row[j]
                if left_char == right_char
                else 1 + min(row[-1], prev_row[j + 1])
            )
    assert edit_distance(left, right) == row[-1]
