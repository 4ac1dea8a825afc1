"""Micro-batch jobs produce the same tables regardless of batch order and are idempotent on replay."""

import os
import time
from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest

from humpyard.model import (
    CARGO,
    DISTINCT_REPORTS,
    FACT,
    LOAD_LOG,
    MART,
    SENDER,
    STAGING,
)
from humpyard.sources.inbox import PACK_SCHEMA, open_inbox
from humpyard.streaming import reports
from humpyard.streaming.deliveries import load_batch, stream_to_staging
from tests.files import build_csv_file, deliver
from tests.helpers import load_time_at, make_df, report, store_rows, values

parametrize_order = pytest.mark.parametrize(
    "step", [1, -1], ids=["forwards", "backwards"]
)


def test_drops_duplicates_regardless_of_lateness(spark, warehouse):
    old_report = report(-5000, shipment_date=None)
    for batch in (
        [old_report, old_report],
        [report(1)],
        [],
        [old_report, report(1), report(2)],
    ):
        reports.append_first_seen(make_df(spark, batch), warehouse)
    assert values(warehouse.read(DISTINCT_REPORTS), "load_dttm") == [
        load_time_at(-5000),
        load_time_at(1),
        load_time_at(2),
    ]


def test_late_row_reads_only_its_own_day_partition(spark, warehouse):
    reports.append_first_seen(make_df(spark, map(report, (1, 2, 3))), warehouse)
    [other_day_file] = (
        warehouse.current()
        .read(DISTINCT_REPORTS, [str(load_time_at(2).date())])
        .inputFiles()
    )
    Path(urlparse(other_day_file).path).write_text(
        "made-up damage that no reader would get past"
    )
    version_before = warehouse.current().number
    reports.append_first_seen(
        make_df(spark, [report(1), report(3), report(1, tariff=1)]), warehouse
    )
    assert values(
        warehouse.current().read(DISTINCT_REPORTS, since=version_before), "tariff"
    ) == [1]


@pytest.mark.parametrize(
    "job",
    [
        reports.append_first_seen,
        partial(reports.update_dimension, dimension=CARGO),
        reports.update_fact,
        reports.update_monthly_traffic,
    ],
)
def test_replayed_batch_writes_nothing(spark, warehouse, tmp_path, job):
    file_listings = []
    for _ in range(2):
        job(make_df(spark, [report(), report(tariff=1, wagon_km=None)]), warehouse)
        file_listings.append(set(tmp_path.rglob("*")))
    assert file_listings[0] == file_listings[1]


@parametrize_order
def test_tie_across_batches_replaces_only_streamed_dimension_rows(
    spark, warehouse, step
):
    store_rows(
        warehouse, CARGO.table, [report(id=5, cargo_code=1, cargo_name="stored")]
    )
    for name in ("a", None)[::step]:
        batch_df = make_df(
            spark, [report(cargo_code=code, cargo_name=name) for code in (1, None)]
        )
        reports.update_dimension(batch_df, warehouse, CARGO)
    assert values(warehouse.read(CARGO.table), "id", "cargo_name") == [
        (5, "stored"),
        (6, "a"),
    ]


@parametrize_order
def test_fact_keeps_best_report_across_batches(spark, warehouse, step):
    store_rows(warehouse, SENDER.table, [report(id=1)])
    # The tie-breaker is tonnage_type, which is not stored in the fact table.
    best_reports = [
        report(1, tariff=1, wagon_km=9),
        report(1, tariff=2, tonnage_type="a", wagon_km=9),
    ]
    lower_ranked_reports = [
        report(2, tariff=1, payer=None),
        report(1, tariff=2, tonnage_type="b", wagon_km=1),
    ]
    ids = []
    for batch in (best_reports, lower_ranked_reports)[::step]:
        reports.update_fact(make_df(spark, batch), warehouse)
        ids.append(values(warehouse.read(FACT), "tariff", "id"))
    assert values(warehouse.read(FACT), "wagon_km", "sender_id") == [(9, 1), (9, 1)]
    assert ids[0] == ids[1]


@parametrize_order
def test_monthly_traffic_counts_latest_version_of_each_shipment_once(
    spark, warehouse, step
):
    arrival = date(2024, 3, 9)
    first_batch = [
        report(1, arrival_date=arrival),
        report(2, wagon_km=5),
        report(shipment_date=None),
    ]
    second_batch = [
        report(2, wagon_km=None),
        report(2, tariff=1, wagon_km=1, arrival_date=arrival),
    ]
    for batch in (first_batch, second_batch, second_batch)[::step]:
        reports.update_monthly_traffic(make_df(spark, batch), warehouse)
    monthly_df = warehouse.read(reports.MONTHLY_TRAFFIC)
    assert values(
        monthly_df, "shipment_month", "shipments", "arrived", "tariff", "wagon_km"
    ) == [
        (date(2024, 3, 1), 2, 1, 1001, 6),
        (None, 1, 0, 1000, 700),
    ]


def test_file_violating_warehouse_constraints_fails_without_affecting_others(
    spark, warehouse, tmp_path
):
    invalid_csv = build_csv_file(
        report(tariff=1), report(tariff=2, departure_region="x" * 61)
    )
    inbox = deliver(
        tmp_path / "inbox",
        {"a.csv": invalid_csv, "b.csv": build_csv_file(report(tariff=3))},
    )
    load_batch(open_inbox(spark, inbox), inbox, warehouse)
    assert values(warehouse.read(STAGING), "tariff") == [3]
    assert values(warehouse.read(MART), "tariff") == [3]
    errors = values(warehouse.read(LOAD_LOG), "error_message")
    assert errors == ["row 2, departure_region: too_long", None]


def test_packs_with_duplicate_file_names_stage_each_version_once(
    spark, warehouse, tmp_path
):
    file_versions = [(1, "1"), (2, "x"), (3, "3"), (3, "3")]
    files = [
        ("a.csv", load_time_at(day), build_csv_file(report(tariff=cell)).encode())
        for day, cell in file_versions
    ]
    packs_path = str(tmp_path / "packs.parquet")
    spark.createDataFrame(files, PACK_SCHEMA).write.parquet(packs_path)
    stream_to_staging(
        packs_path, warehouse, str(tmp_path / "progress")
    ).awaitTermination()
    staged_rows = values(warehouse.read(STAGING), "load_dttm", "tariff")
    assert [tariff for _, tariff in staged_rows] == [1, 3]

    version_before = warehouse.current().number
    stream_to_staging(
        packs_path, warehouse, str(tmp_path / "progress lost")
    ).awaitTermination()
    assert warehouse.current().number == version_before


def test_watched_folder_is_staged_exactly_once_across_restarts(warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    checkpoint_dir = str(tmp_path / "progress")
    deliver(inbox, {"a.csv": build_csv_file(report()), "empty.csv": ""})
    query = stream_to_staging(str(inbox), warehouse, checkpoint_dir, every="1 second")
    initial_version = warehouse.current().number
    deadline = time.monotonic() + 120
    deliver(tmp_path, {"_late.csv": build_csv_file(report())})
    os.utime(tmp_path / "_late.csv", (0, 0))
    (tmp_path / "_late.csv").rename(inbox / "_late.csv")
    while warehouse.current().number == initial_version and time.monotonic() < deadline:
        query.awaitTermination(0.2)
    query.stop()
    staged_version = warehouse.current()
    assert values(staged_version.read(STAGING), "source_file_name") == [
        "_late.csv",
        "a.csv",
    ]
    assert values(staged_version.read(LOAD_LOG), "status") == [
        "failed",
        "success",
        "success",
    ]

    stream_to_staging(str(inbox), warehouse, checkpoint_dir).awaitTermination()
    assert warehouse.current().number == staged_version.number
