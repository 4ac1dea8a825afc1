"""Tests for delivery withdrawal, rejected loads and dashboard totals."""

import pytest

from humpyard.analytics.panels import dashboards_with_total, rollup_all_hierarchies
from humpyard.model import FACT, MART, STAGING, WAREHOUSE_TABLES, WITHDRAWN_REPORTS
from humpyard.plans.load import load_new_staging, load_warehouse
from humpyard.plans.withdraw import withdraw_files
from humpyard.quality.integrity import LoadRefused
from humpyard.queries.warehouse import validate_load_before_publish
from tests.helpers import make_df, report, store_rows, values


def test_withdrawn_file_is_removed_and_never_reloaded(spark, warehouse):
    history = [report(1, tariff=1), report(2, tariff=2, cargo_name="wrong")]
    store_rows(warehouse, STAGING, history)
    load_new_staging(warehouse)
    [retained_id] = values(warehouse.read(MART).filter("tariff = 1"), "id")
    with warehouse.draft() as txn:
        txn.append(STAGING, make_df(spark, [report(0, tariff=3), report(2, tariff=4)]))

    withdraw_files(warehouse, make_df(spark, [report(2)]))
    assert values(warehouse.read(MART), "id", "cargo_name") == [(retained_id, "coal")]
    assert values(warehouse.read(WITHDRAWN_REPORTS), "tariff") == [2, 4]
    version_after_withdrawal = warehouse.current().number
    withdraw_files(warehouse, make_df(spark, [report(2)]))
    assert warehouse.current().number == version_after_withdrawal

    load_new_staging(warehouse)
    load_warehouse(make_df(spark, history), warehouse)
    assert values(warehouse.read(MART), "id", "tariff") == [(retained_id, 1), (3, 3)]


def test_withdrawal_is_rejected_when_row_history_is_missing(spark, warehouse):
    store_rows(warehouse, FACT, [report(1, id=1)])
    store_rows(warehouse, STAGING, [report(2)])
    with pytest.raises(LoadRefused, match="history"):
        withdraw_files(warehouse, make_df(spark, [report(2)]))


def test_rejected_dataset_load_writes_no_warehouse_tables(spark, data_dir, warehouse):
    is_rejected = not validate_load_before_publish(spark, data_dir, warehouse).isEmpty()
    assert {warehouse.read(table).isEmpty() for table in WAREHOUSE_TABLES} == {
        is_rejected
    }


def test_grand_totals_are_returned_for_empty_input(spark):
    empty_df = make_df(spark, [], MART)
    assert values(dashboards_with_total(empty_df), "panel", "shipments") == [
        ("total", 0)
    ]
    assert (
        values(rollup_all_hierarchies(empty_df), "depth", "shipments", "volume")
        == [(0, 0, None)] * 3
    )
