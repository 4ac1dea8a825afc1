"""Tests for rule-based URL filtering. The URLs are synthetic."""

import re

import pyarrow as pa
import pytest

from humpyard.llm import queries, queries_sql
from humpyard.llm.url_filter import classify_urls
from tests.helpers import assert_same_rows, query_duckdb, values
from tests.llm.corpus import get_executed_plan, table

RULES = [
    ("test", "/", "allow"),
    ("Shop.test", "/a/1", "block"),
    ("shop.test", "/a/12", "allow"),
    ("tie.test", "/", "allow"),
    ("tie.test", "/", "block"),
    ("tie.test", "/", "block"),
    (None, "/", "block"),
]
LONG_HOST = "a." * 9000 + "test"
LONG_PATH = "/b" * 90_000
CASES = {
    "https://WWW.SHOP.test/a/19?x=/a/12#y": (
        "www.shop.test",
        "/a/19",
        "shop.test/a/1",
        "block",
    ),
    "https://shop.test/a/123": ("shop.test", "/a/123", "shop.test/a/12", "allow"),
    "https://shop.test/A/1": ("shop.test", "/A/1", "test/", "allow"),
    "https://workshop.test/a/1": ("workshop.test", "/a/1", "test/", "allow"),
    "x://tie.test/?next=y://z": ("tie.test", "/", "tie.test/", "block"),
    "https://É.test?/": ("É.test", "", None, "allow"),
    f"s://{LONG_HOST}{LONG_PATH}": (LONG_HOST, LONG_PATH, "test/", "allow"),
    "shop.test/a/1": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages_df(spark, rows):
    return table(spark, rows, page_id=pa.int64(), url=pa.string())


def make_rules_df(spark, rows):
    return table(spark, rows, host=pa.string(), path=pa.string(), verdict=pa.string())


@pytest.mark.parametrize("limit", [2**20, 0], ids=["broadcast", "salted shuffle"])
def test_longest_matching_rule_takes_precedence(spark, configure, limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    classified_df = classify_urls(
        make_pages_df(spark, enumerate(CASES)),
        make_rules_df(spark, RULES),
        broadcast_bytes=limit,
    )
    assert ("Broadcast" in get_executed_plan(classified_df)) == bool(limit)
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_executed_plan(classified_df)
    )
    assert [row[1:] for row in values(classified_df, *classified_df.columns)] == list(
        CASES.values()
    )


def test_hash_prefix_collision_is_not_a_match(spark):
    hosts_df = spark.range(300_000).selectExpr("'h' || id AS host")
    collisions = hosts_df.selectExpr(
        "host", "left(sha2(host || '#/', 256), 8) AS prefix"
    ).groupBy("prefix")
    collisions = (
        collisions.agg({"host": "collect_list"})
        .toDF("prefix", "hosts")
        .filter("size(hosts) = 2")
    )
    blocked_host, colliding_host = collisions.first().hosts
    pages_df = make_pages_df(
        spark, [(1, f"s://{blocked_host}/"), (2, f"s://{colliding_host}/")]
    )
    classified_df = classify_urls(
        pages_df, make_rules_df(spark, [(blocked_host, "/", "block")])
    )
    assert values(classified_df, "page_id", "verdict") == [(1, "block"), (2, "allow")]


def test_handles_duplicate_rows_null_ids_and_empty_tables(spark):
    rows = [(1, "s://tie.test/"), (1, "s://tie.test/"), (None, "s://test/")]
    classified_df = classify_urls(
        make_pages_df(spark, rows), make_rules_df(spark, RULES)
    )
    assert values(classified_df, "page_id", "verdict") == [
        (1, "block"),
        (1, "block"),
        (None, "allow"),
    ]
    unmatched_df = classify_urls(
        make_pages_df(spark, rows), make_rules_df(spark, []), default="block"
    )
    assert values(unmatched_df, "verdict") == ["block"] * 3
    assert classify_urls(
        make_pages_df(spark, []), make_rules_df(spark, RULES)
    ).isEmpty()


def test_rejects_invalid_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(
            make_pages_df(spark, []), make_rules_df(spark, [("test", "/", "deny")])
        )


def test_dataset_verdicts_match_duckdb(spark, data_dir, duck):
    assert_same_rows(
        queries.url_verdicts(spark, data_dir),
        query_duckdb(duck, queries_sql.URL_VERDICTS),
    )
