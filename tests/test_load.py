"""Tests for the warehouse load rules, using a small set of handwritten shipment reports."""

from datetime import date

import pytest

from humpyard.model import (
    CARGO,
    CONSIGNEE,
    FACT,
    FACT_CHANGES,
    LOAD_BATCH,
    MART,
    SENDER,
    WAREHOUSE_TABLES,
)
from humpyard.operators.lookups import look_up_foreign_keys
from humpyard.operators.merge import (
    NEWER_WINS_KEEPING_SENDER,
    NEWER_WINS_NULL_KEYS_DISTINCT,
)
from humpyard.plans import load
from humpyard.plans.backfill import backfill
from humpyard.plans.repair import deduplicate_star, refresh_mart
from humpyard.plans.upsert import MergeCounts, upsert
from humpyard.quality.integrity import LoadRefused
from humpyard.sources.warehouse import Warehouse
from tests.helpers import load_time_at, make_df, report, store_rows, values

MAY = date(2024, 5, 1)
FIRST_LOAD = [
    report(2, document_number="repeated"),
    report(2, document_number="repeated"),
    report(2, document_number="repeated", source_file_name="other.csv"),
    report(2, document_number="tied", wagon_km=None, cargo_code=12, cargo_name="b"),
    report(2, document_number="tied", wagon_km=9, cargo_code=12, cargo_name="a"),
    report(2, document_number="tied", wagon_km=None, cargo_code=12, cargo_name="a"),
    report(2, document_number="no payer", payer=None),
    report(1, document_number="payer lost at once", wagon_km=1),
    report(2, document_number="payer lost at once", wagon_km=2, payer=None),
    report(2, document_number="payer lost later", wagon_km=1),
    report(2, document_number="corrected", wagon_km=1, arrival_date=MAY),
    report(2, document_number="outdated", wagon_km=1),
    report(2, document_number="repriced", tariff=1),
    report(2, document_number="undated", shipment_date=None),
    report(2, document_number="in May", shipment_date=MAY),
]
SECOND_LOAD = [
    report(3, document_number="payer lost later", wagon_km=2, payer=None),
    report(3, document_number="corrected", wagon_km=2, cargo_name="COAL"),
    report(1, document_number="outdated", wagon_km=2),
    report(3, document_number="repriced", tariff=2),
    report(2, document_number="undated", shipment_date=None, wagon_km=2),
]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Run both loads and return the warehouse along with its snapshot after each load."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("loaded")))
    snapshots = []
    for reports in (FIRST_LOAD, SECOND_LOAD):
        load.load_warehouse(make_df(spark, reports), warehouse)
        snapshots.append(warehouse.current())
    return warehouse, *snapshots


@pytest.fixture
def shown(loaded):
    mart_df = loaded[2].read(MART)
    return lambda document, *columns: values(
        mart_df.filter(mart_df.document_number == document), *columns
    )


def merge(warehouse, table, rows, **kwargs):
    with warehouse.draft() as txn:
        return upsert(txn, table, make_df(txn.spark, rows, table).drop("id"), **kwargs)


def test_deduplicates_batch_by_lineage_and_loads_one_shipment(loaded, shown):
    assert (
        loaded[1].read(LOAD_BATCH).filter("document_number = 'repeated'").count() == 2
    )
    assert len(shown("repeated", "id")) == 1


def test_breaks_ties_by_smallest_values_with_nulls_last(shown):
    assert shown("tied", "wagon_km", "cargo_name") == [(9, "a")]


def test_unmatched_lookup_nulls_dimension_columns_but_keeps_shipment(loaded, shown):
    assert shown("no payer", "departure_country", "receiver") == [(None, "Harbour")]
    assert values(loaded[2].read(SENDER.table), "payer") == ["Mine", None]


def test_prefers_resolved_sender_over_newer_report_within_and_across_loads(shown):
    assert (
        shown("payer lost at once", "wagon_km")
        == shown("payer lost later", "wagon_km")
        == [1]
    )


def test_only_strictly_newer_reports_overwrite_values_including_with_nulls(shown):
    assert shown("corrected", "wagon_km", "arrival_date") == [(2, None)]
    assert shown("outdated", "wagon_km") == [1]
    assert shown("undated", "wagon_km") == [700]


def test_changed_tariff_inserts_new_shipment(shown):
    assert shown("repriced", "tariff") == [1, 2]


def test_surrogate_keys_are_stable_and_contiguous(loaded):
    _, first, second = loaded
    for table in WAREHOUSE_TABLES:
        before, after = (
            values(snapshot.read(table), "id", *table.key)
            for snapshot in (first, second)
        )
        assert after[: len(before)] == before
        assert [row[0] for row in after] == list(range(1, len(after) + 1))


def test_rewrites_only_changed_month_partitions(loaded):
    _, first, second = loaded
    for table in (FACT, MART):
        assert [
            folder.period for folder in second.folders(table, since=first.number)
        ] == ["2024-03-01"]


def test_mart_change_feed_contains_only_changed_fact_rows(loaded):
    assert values(loaded[2].read(FACT_CHANGES), "document_number") == [
        "corrected",
        "repriced",
    ]


@pytest.mark.parametrize("table", [FACT, CARGO.table], ids=["fact", "dimension"])
def test_inserts_append_and_updates_rewrite_only_affected_files(warehouse, table):
    files = []
    for day, key_value in ((1, 1), (1, 2), (2, 2)):
        merge(warehouse, table, [report(day, tariff=key_value, cargo_code=key_value)])
        files.append(values(warehouse.read(table), "id", "_metadata.file_path"))
    assert files[0][0] == files[1][0] == files[2][0] and files[1][1] != files[2][1]


def test_reload_is_idempotent_and_writes_no_warehouse_tables(spark, loaded):
    warehouse = loaded[0]
    version_before = warehouse.current().number
    merge_counts = load.load_warehouse(
        make_df(spark, FIRST_LOAD + SECOND_LOAD), warehouse
    )
    assert set(merge_counts.values()) == {MergeCounts()}
    assert not any(
        warehouse.current().folders(table, since=version_before)
        for table in WAREHOUSE_TABLES
    )


def test_dimension_change_propagates_to_existing_mart_rows_only_on_refresh(
    loaded, shown
):
    assert shown("corrected", "cargo_name") + shown("in May", "cargo_name") == [
        "COAL",
        "coal",
    ]
    warehouse = loaded[0]
    assert set(values(refresh_mart(warehouse), "stale_blocks")) == {1}
    assert set(values(warehouse.read(MART), "cargo_name")) == {"COAL", "a"}
    assert values(warehouse.read(MART), "id") == values(loaded[2].read(MART), "id")
    assert refresh_mart(warehouse).isEmpty()


def test_overlong_region_rejects_load_even_in_superseded_report(spark, warehouse):
    version_before = warehouse.current().number
    reports_df = make_df(spark, [report(1, departure_region="я" * 61), report(2)])
    with pytest.raises(LoadRefused, match="departure_region"):
        load.load_warehouse(reports_df, warehouse)
    assert warehouse.current().number == version_before


def test_backfill_processes_interrupted_new_and_changed_quarters(
    spark, warehouse, monkeypatch
):
    history_df = make_df(
        spark,
        [
            report(1, tariff=1, departure_region="x" * 61),
            report(100, departure_region="x" * 60),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(load, "merge_mart", lambda _: 1 / 0)
        backfill(history_df, warehouse)
    partial_snapshot = warehouse.current()
    assert (
        partial_snapshot.read(FACT).count(),
        partial_snapshot.read(MART).count(),
    ) == (1, 0)

    restarted = Warehouse(spark, warehouse.location)
    assert backfill(history_df, restarted) == {date(2025, 4, 1): True}
    assert values(restarted.read(MART), "tariff", "departure_region") == [
        (1000, "x" * 60)
    ]
    assert restarted.current().folders(FACT) == partial_snapshot.folders(FACT)
    assert backfill(history_df, restarted) == {}

    new_df = make_df(spark, [report(-1, tariff=2), report(101, tariff=3)])
    assert list(backfill(history_df.union(new_df), restarted)) == [
        date(2024, 10, 1),
        date(2025, 4, 1),
    ]
    assert values(restarted.read(MART), "tariff") == [2, 3, 1000]


def test_lookup_prefers_exact_key_then_smallest_key_then_lowest_id(spark):
    names_by_id = {1: None, 2: "b", 3: "a", 4: "a", 5: "c"}
    dim_rows = [
        report(id=row_id, receiver=name) for row_id, name in names_by_id.items()
    ]
    dim_rows.append(report(id=6, receiver="no code", receiver_okpo=None))
    reports = [*dim_rows, report(receiver="unknown")]
    actual_df = look_up_foreign_keys(
        make_df(spark, reports), {CONSIGNEE: make_df(spark, dim_rows, CONSIGNEE.table)}
    )
    assert values(actual_df, "receiver", "consignee_id") == [
        *[("a", 3), ("a", 3), ("b", 2), ("c", 5)],
        *[("no code", None), ("unknown", 3), (None, 1)],
    ]


def test_upsert_evaluates_duplicate_target_rows_independently_across_files(
    spark, warehouse
):
    duplicates = [report(1, id=1, sender_id=7), report(1, id=2), report(5, id=3)]
    store_rows(warehouse, FACT, [*duplicates, report(1, id=4, tariff=0)])
    with warehouse.draft() as txn:
        txn.append(FACT, make_df(spark, [report(2, id=5)], FACT))
    source = [report(3), report(4, tariff=0)]
    for expected_counts in (MergeCounts(updated=2), MergeCounts()):
        assert (
            merge(warehouse, FACT, source, rule=NEWER_WINS_KEEPING_SENDER)
            == expected_counts
        )
    versions = values(warehouse.read(FACT), "id", "load_dttm")
    assert versions == [
        (1, load_time_at(1)),
        (2, load_time_at(3)),
        (3, load_time_at(5)),
        (4, load_time_at(4)),
        (5, load_time_at(3)),
    ]


def test_null_keys_distinct_rule_always_inserts_rows_with_null_keys(warehouse):
    reports = [report(), report(container_number="C1")]
    for _ in range(2):
        merge(warehouse, FACT, reports, rule=NEWER_WINS_NULL_KEYS_DISTINCT)
    assert values(warehouse.read(FACT), "container_number") == ["C1", None, None]


def test_new_dimension_ids_do_not_collide_with_orphan_foreign_keys(warehouse):
    store_rows(warehouse, CARGO.table, [report(id=1)])
    store_rows(warehouse, FACT, [report(id=1, cargo_id=2**40)])
    merge(warehouse, CARGO.table, [report(cargo_code=12)])
    assert values(warehouse.read(CARGO.table), "id") == [1, 2**40 + 1]


@pytest.mark.parametrize(
    ("source", "problem"),
    [([report(1), report(2)], "repeated keys"), ([report(wagon_id=9)], "dangling")],
)
def test_rows_violating_key_constraints_are_not_committed(warehouse, source, problem):
    with pytest.raises(LoadRefused, match=problem):
        merge(warehouse, FACT, source)
    assert warehouse.read(FACT).isEmpty()


def test_deduplication_remaps_foreign_keys_to_latest_dimension_row(warehouse):
    duplicates = [
        report(day, id=row_id, cargo_code=None)
        for row_id, day in ((1, 1), (2, 2), (3, 2))
    ]
    store_rows(warehouse, CARGO.table, duplicates)
    facts = [report(2, id=1), report(1, id=2, sender_id=8, cargo_id=1)]
    store_rows(warehouse, FACT, [*facts, report(id=3, tariff=0, cargo_id=9)])
    deduplicate_star(warehouse)
    assert values(warehouse.read(CARGO.table), "id") == [2]
    assert values(warehouse.read(FACT), "id", "sender_id", "cargo_id") == [
        (2, 8, 2),
        (3, None, 9),
    ]


def test_mart_merge_fully_replaces_or_keeps_each_duplicate_row(warehouse):
    duplicates = [
        report(day, id=n, sender=f"old {n}")
        for n, day in ((1, 1), (2, 3), (3, 5), (4, 2))
    ]
    store_rows(warehouse, MART, [*duplicates, report(id=5, tariff=0, sender="other")])
    store_rows(warehouse, SENDER.table, [report(id=7, sender="new")])
    store_rows(
        warehouse, FACT, [report(3, id=1, sender_id=7), report(3, id=2, tariff=2)]
    )
    assert load.merge_mart(warehouse) == MergeCounts(inserted=1, updated=1)
    assert values(warehouse.read(MART), "id", "sender", "cargo_name") == [
        *[(1, "new", None), (2, "old 2", "coal"), (3, "old 3", "coal")],
        *[(4, "new", None), (5, "other", "coal"), (6, None, None)],
    ]
