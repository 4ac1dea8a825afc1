"""Test that buckets stay small under key skew and bucketed joins match plain joins."""

from collections import Counter
from datetime import date

from humpyard.model import DIMENSIONS, FACT, FOREIGN_KEYS, MART
from humpyard.operators import lots, star
from tests.helpers import assert_same_rows, make_df, report, values


def dimensions(spark, *rows):
    return {dim: make_df(spark, rows, dim.table) for dim in DIMENSIONS}


def test_partition_size_is_bounded_for_skewed_sender(spark, monkeypatch):
    monkeypatch.setattr(lots, "MOST_ROWS", 25)
    reports = [
        report(day, document_number=f"D{n}") for n in range(400) for day in (1, 2)
    ]
    best_df = star.select_best_reports(
        make_df(spark, reports), dimensions(spark, report(id=7))
    )
    rows = values(
        best_df.selectExpr("*", "spark_partition_id() AS task"), "task", *FOREIGN_KEYS
    )
    assert [row[1:] for row in rows] == [(7, 7, 7, 7)] * 400
    assert max(Counter(row[0] for row in rows).values()) <= 25


def test_bucketed_denormalization_matches_plain_join(spark, warehouse, monkeypatch):
    monkeypatch.setattr(lots, "MOST_ROWS", 30)
    monkeypatch.setattr(lots, "LEAST_ROWS", 30)
    dim_dfs = dimensions(
        spark, report(id=1), report(id=2, sender=None, cargo_name="ore")
    )
    dates = [None, date(2024, 1, 1), *[date(2024, 2, 1)] * 3]
    ids = [1, 2, None, 9]
    rows = [
        report(id=n, shipment_date=dates[n % 5], document_number=f"D{n}")
        | {column: ids[n // 4**i % 4] for i, column in enumerate(FOREIGN_KEYS)}
        for n in range(300)
    ]
    fact_df = make_df(spark, rows, FACT)
    period = warehouse.current().period(MART)
    bucketed_df = star.denormalize(fact_df, dim_dfs, period)
    joined_df = star.denormalize(fact_df, dim_dfs)
    assert_same_rows(bucketed_df.select(*joined_df.columns), joined_df)
    partition_dates = values(
        bucketed_df.selectExpr("*", "spark_partition_id() AS task"),
        "task",
        "shipment_date",
    )
    assert (
        len(set(partition_dates)) == 10 and max(Counter(partition_dates).values()) < 50
    )
    assert star.denormalize(fact_df.filter("false"), dim_dfs, period).isEmpty()
