"""The Bloom filter has no false negatives, and distinct rows get distinct digests."""

from datetime import timedelta

import pytest

from humpyard.functions.keys import digest
from humpyard.operators import sieve
from tests.helpers import assert_same_rows, load_time_at, values


@pytest.mark.parametrize("words", [4, sieve.WORDS], ids=["crowded", "roomy"])
def test_bloom_filter_misses_no_matching_or_duplicate_rows(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(560).selectExpr("nullif(id % 500, 7) AS key", "id > 540 AS late")
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        df, df.filter("key IS NULL OR key < 60"), ["key"]
    )
    assert (
        unmatched_df.filter("key IS NULL OR key < 60").isEmpty()
        and not unmatched_df.isEmpty()
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert_same_rows(sieve.drop_exact_duplicates(df, ["key"]), df.distinct())


def test_digest_distinguishes_nulls_column_boundaries_and_microseconds(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("ab", "я"),
        ("a", "bя"),
        (None, None),
    ]
    rows = [
        (*pair, load_time_at(1) + timedelta(microseconds=n))
        for pair in pairs
        for n in (0, 1)
    ]
    rows = spark.createDataFrame(rows * 2, "a string, b string, time timestamp_ntz")
    digest_counts_df = (
        rows.selectExpr(f"{digest(rows.columns)} AS content").groupBy("content").count()
    )
    assert values(digest_counts_df, "count") == [2] * 14
