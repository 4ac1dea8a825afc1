"""Tests for warehouse commits, snapshots and catalog views."""

from datetime import date

import pytest

from humpyard.model import CARGO, CORE_TABLES, FACT, MART, STAGING, WAREHOUSE_TABLES
from humpyard.plans.compact import compact, find_unused_folders
from humpyard.plans.dashboards import select_from_mart
from humpyard.plans.snapshot import set_up_warehouse, take_snapshot
from humpyard.plans.upsert import upsert
from humpyard.scratch import Scratch
from humpyard.sources.catalog import register_views
from humpyard.sources.dataset import Dataset
from humpyard.sources.warehouse import ConcurrentModificationError, Warehouse
from tests.helpers import (
    assert_same_rows,
    load_time_at,
    make_df,
    report,
    store_rows,
    values,
)

SHIPMENTS = [
    report(id=1, shipment_date=date(2024, 3, 31)),
    report(id=2, shipment_date=date(2024, 4, 1)),
    report(id=3, shipment_date=None),
]


def test_new_warehouse_has_empty_typed_tables_with_headers_as_comments(
    spark, warehouse
):
    reopened = Warehouse(spark, warehouse.location).current()
    expected_schemas = {table.name: table.schema for table in CORE_TABLES}
    assert {table.name: table.schema for table in reopened.tables()} == expected_schemas
    assert reopened.read(MART).isEmpty()
    assert reopened.read(MART).schema["tariff"].metadata == {"comment": "Тариф"}


def test_append_resolves_columns_by_name(spark, warehouse):
    for tariff in (1, 2):
        with warehouse.draft() as txn:
            txn.append(
                STAGING,
                spark.sql(f"SELECT {tariff} AS tariff, 'A' AS sender, 0 AS note"),
            )
    staged_df = warehouse.read(STAGING)
    assert values(staged_df, "tariff", "sender", "payer") == [
        (1, "A", None),
        (2, "A", None),
    ]


def test_failed_transaction_rolls_back_and_cleans_up(spark, warehouse, tmp_path):
    with pytest.raises(KeyError), warehouse.draft() as txn:
        txn.append(STAGING, make_df(spark, [report()]))
        assert (txn.read(STAGING).count(), warehouse.read(STAGING).count()) == (1, 0)
        raise KeyError
    assert warehouse.read(STAGING).isEmpty()
    assert not list(tmp_path.rglob("*.parquet"))


def test_later_of_two_concurrent_commits_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentModificationError), warehouse.draft() as stale_txn:
        stale_txn.append(STAGING, make_df(spark, [report(tariff=1)]))
        store_rows(warehouse, STAGING, [report(tariff=2)])
    assert values(warehouse.read(STAGING), "tariff") == [2]


def test_partition_overwrite_preserves_other_partitions_and_earlier_versions(
    spark, warehouse
):
    store_rows(warehouse, FACT, SHIPMENTS)
    before = warehouse.current()
    assert values(before.read(FACT, ["2024-04-01", "undated"]), "id") == [2, 3]
    with warehouse.draft() as txn:
        march_files = txn.read(FACT, ["2024-03-01"]).inputFiles()
        txn.revise(FACT, march_files, make_df(spark, [report(id=4)], FACT))
    assert values(warehouse.read(FACT), "id") == [2, 3, 4]
    assert values(warehouse.edition(before.number).read(FACT), "id") == [1, 2, 3]

    assert find_unused_folders(warehouse, keep=2) == []
    [unused_folder] = find_unused_folders(warehouse, keep=1)
    assert unused_folder == f"{warehouse.location}/{before.folders(FACT)[0].path}"


def test_warehouse_can_be_moved(spark, warehouse, tmp_path):
    store_rows(warehouse, FACT, SHIPMENTS)
    moved = Warehouse(
        spark, str((tmp_path / "warehouse").rename(tmp_path / "new place"))
    )
    assert values(moved.read(FACT), "id") == [1, 2, 3]
    assert find_unused_folders(moved, keep=1) == []
    with moved.draft() as txn:
        upsert(
            txn, FACT, make_df(spark, [report(2, shipment_date=None)], FACT).drop("id")
        )
    assert values(moved.read(FACT), "load_dttm") == [
        load_time_at(1),
        load_time_at(1),
        load_time_at(2),
    ]


def test_upsert_partitions_linked_table_without_modifying_source(
    spark, warehouse, tmp_path
):
    source_path = str(tmp_path / "source")
    make_df(spark, SHIPMENTS, FACT).coalesce(1).write.parquet(source_path)
    with warehouse.draft() as txn:
        txn.link(FACT, source_path)
        changes = [report(), report(2, shipment_date=None)]
        upsert(txn, FACT, make_df(spark, changes, FACT).drop("id"))
    assert values(warehouse.current().read(FACT, ["2024-03-01"]), "id") == [1, 4]
    assert values(warehouse.read(FACT), "id") == [1, 2, 3, 4]
    assert values(spark.read.parquet(source_path), "id") == [1, 2, 3]


def test_snapshot_restore_overwrites_all_tables_and_round_trips(
    spark, warehouse, data_dir, tmp_path
):
    store_rows(warehouse, CARGO.table, [report(id=-1)])
    set_up_warehouse(spark, warehouse.location, snapshot=data_dir)
    take_snapshot(warehouse, str(tmp_path / "copy"))
    for table in WAREHOUSE_TABLES:
        snapshot_df = Dataset(spark, str(tmp_path / "copy")).read(table)
        assert_same_rows(snapshot_df, Dataset(spark, data_dir).read(table))


def test_rewriting_one_file_keeps_other_files_in_folder_referenced(spark, warehouse):
    store_rows(warehouse, CARGO.table, [report(id=n, cargo_code=n) for n in range(4)])
    with warehouse.draft() as txn:
        txn.replace(CARGO.table, txn.read(CARGO.table).repartitionByRange(4, "id"))
    with warehouse.draft() as txn:
        upsert(
            txn,
            CARGO.table,
            make_df(spark, [report(2, cargo_code=1)], CARGO.table).drop("id"),
        )
    assert values(warehouse.read(CARGO.table), "load_dttm") == [load_time_at(1)] * 3 + [
        load_time_at(2)
    ]
    assert len(find_unused_folders(warehouse, keep=1)) == 1


def test_compaction_merges_small_files_without_affecting_incremental_reads(
    spark, warehouse
):
    for _ in range(3):
        with warehouse.draft() as txn:
            txn.append(FACT, make_df(spark, SHIPMENTS, FACT))
    before = warehouse.current()
    compact(warehouse, least_files=3)
    assert_same_rows(warehouse.read(FACT), before.read(FACT))
    assert len(warehouse.read(FACT).inputFiles()) == len(SHIPMENTS)
    assert warehouse.current().folders(FACT, since=before.number) == []


def test_compaction_collects_only_paths_of_merged_files(spark, warehouse, monkeypatch):
    for rows in (SHIPMENTS, SHIPMENTS[:1], SHIPMENTS[:1]):
        with warehouse.draft() as txn:
            txn.append(FACT, make_df(spark, rows, FACT))
    before_df, collected = warehouse.read(FACT), []
    original_collect = type(before_df).collect

    def spy_collect(df):
        collected.append(original_collect(df))
        return collected[-1]

    with monkeypatch.context() as patch:
        patch.setattr(type(before_df), "collect", spy_collect)
        compact(warehouse, least_files=3)
    assert (
        str(collected).count("/period=")
        == str(collected).count("/period=2024-03-01/")
        == 3
    )
    assert len(warehouse.read(FACT).inputFiles()) == len(SHIPMENTS)
    assert_same_rows(warehouse.read(FACT), before_df)


def test_unpartitioned_table_is_compacted_at_file_count_threshold(spark, warehouse):
    for i, expected_file_count in enumerate([1, 2, 1]):
        with warehouse.draft() as txn:
            df = make_df(spark, [report(id=i, cargo_code=i)], CARGO.table)
            txn.append(CARGO.table, df.coalesce(1))
        compact(warehouse, least_files=3)
        assert len(warehouse.read(CARGO.table).inputFiles()) == expected_file_count
    assert warehouse.read(CARGO.table).count() == 3


def test_date_range_filter_prunes_month_partitions(warehouse):
    store_rows(warehouse, MART, SHIPMENTS)
    march_df = select_from_mart(
        warehouse.current(), date(2024, 3, 15), date(2024, 3, 31)
    )
    assert [path.split("/")[-2] for path in march_df.inputFiles()] == [
        "period=2024-03-01"
    ]
    assert values(march_df, "id") == [1]
    assert values(select_from_mart(warehouse.current(), last_day=date.max), "id") == [
        1,
        2,
    ]


def test_catalog_views_reflect_later_commits_and_prune_partitions(spark, warehouse):
    store_rows(warehouse, FACT, SHIPMENTS[:1])
    assert "demo_star.fact_shipments" in register_views(warehouse, prefix="demo_")
    store_rows(Warehouse(spark, warehouse.location), FACT, SHIPMENTS)
    assert values(spark.table("demo_star.fact_shipments"), "id") == [1, 2, 3]
    april_df = spark.sql(
        "SELECT id FROM demo_star.fact_shipments WHERE period = '2024-04-01'"
    )
    assert [row.id for row in april_df.collect()] == [2]
    scan = april_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 1
    assert (
        spark.table("demo_mart.shipment_mart").dtypes[:-1]
        == warehouse.read(MART).dtypes
    )
    describe_df = spark.sql("DESCRIBE demo_mart.shipment_mart")
    assert ("tariff", "Тариф") in values(describe_df, "col_name", "comment")


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": str(tmp_path)})
    (tmp_path / "foreign").touch()
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.iterdir()] == ["foreign"]
