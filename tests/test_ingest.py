"""Tests for ingestion from inbox to staging to mart. All files, valid or not, are synthetic."""

import hashlib
import os
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from humpyard.model import (
    EXCLUDED_DELIVERIES,
    FIELDS,
    FILE_OUTCOMES,
    LOAD_LOG,
    MART,
    PROCESSED_FILES,
    STAGING,
)
from humpyard.plans import ingest
from humpyard.plans.load import load_new_staging
from humpyard.quality.integrity import LoadRefused
from humpyard.queries import deliveries, deliveries_sql, routine, streams, warehouse_sql
from humpyard.sources.deliveries import decode_files
from humpyard.sources.inbox import open_inbox
from tests import brute_force
from tests.files import build_csv_file, deliver, xlsb_file
from tests.helpers import (
    assert_same_rows,
    load_time_at,
    load_by_sql,
    query_duckdb,
    report,
    store_rows,
    values,
)

MICROSECOND = timedelta(microseconds=1)


@pytest.fixture(scope="module")
def decoded(spark, data_dir, tmp_path_factory):
    inbox = open_inbox(spark, f"{data_dir}/inbox_files.parquet")
    rows_df, failures_df = decode_files(
        inbox, str(tmp_path_factory.mktemp("inbox") / "decoded")
    )
    return rows_df.toArrow().to_pylist(), set(values(failures_df, "file_path"))


@pytest.fixture
def expected(decoded, duck):
    """Return the dataset's expected staging rows and per-file log entries, cast by brute force."""
    rows, unreadable_paths = decoded
    staged_rows, log_entries = [], []
    for path, suffix, _, ordinal in duck.sql(deliveries_sql.DISCOVER_FILES).fetchall():
        typed_rows = [
            {
                f.name: brute_force.cast_cell(f, row[f.name], suffix != "csv")
                for f in FIELDS
            }
            for row in rows
            if row["file_path"] == path
        ]
        load_time = deliveries.RUN_TIME + ordinal * MICROSECOND
        if path in unreadable_paths or any(
            error for row in typed_rows for _, error in row.values()
        ):
            log_entries.append((path, load_time, "failed", 0))
            continue
        log_entries.append((path, load_time, "success", len(typed_rows)))
        lineage = {"load_dttm": load_time, "source_file_name": path}
        staged_rows += [
            {column: cell[0] for column, cell in row.items()} | lineage
            for row in typed_rows
        ]
    return pa.Table.from_pylist(staged_rows, to_arrow_schema(STAGING.schema)), sorted(
        log_entries
    )


def test_staged_rows_match_brute_force(spark, data_dir, expected):
    assert_same_rows(deliveries.ingest_files_to_staging(spark, data_dir), expected[0])


def test_writes_one_load_log_entry_per_file(spark, data_dir, duck, expected):
    log_df = deliveries.write_load_log(spark, data_dir)
    assert (
        values(log_df, "file_name", "load_ts", "status", "rows_inserted") == expected[1]
    )
    assert log_df.where(
        "(status = 'failed') <> coalesce(error_message <> '', false)"
    ).isEmpty()
    [(last_id,)] = duck.sql("SELECT max(log_id) FROM load_log").fetchall()
    assert values(log_df, "log_id") == [
        last_id + i + 1 for i in range(len(expected[1]))
    ]


def test_files_to_mart_matches_reference_sql(spark, data_dir, duck, expected):
    duck.register("staged_shipments", expected[0])
    mart_df = deliveries.files_to_mart(spark, data_dir)
    assert_same_rows(mart_df, query_duckdb(duck, warehouse_sql.LOAD_WAREHOUSE_INITIAL))


def test_two_incremental_runs_match_two_sql_loads(spark, data_dir, duck, expected):
    duck.register("accepted", expected[0])
    early_filter = f"modified_at < '{routine.EARLIER_RUN_TIME}'"
    snapshot_names = ["given", "halfway"]
    runs = (
        (routine.EARLIER_RUN_TIME, early_filter, early_filter),
        (deliveries.RUN_TIME, "true", f"NOT {early_filter}"),
    )
    for snapshot_name, (run_time, visible_filter, new_filter) in zip(
        snapshot_names, runs
    ):
        duck.register(snapshot_name, query_duckdb(duck, "FROM shipment_mart"))
        files_sql = f"""SELECT file_path, modified_at, row_number() OVER (ORDER BY file_path) AS place
            FROM ({deliveries_sql.DISCOVER_FILES}) NATURAL JOIN inbox_files WHERE {visible_filter}"""
        staged_sql = f"""SELECT a.* REPLACE (TIMESTAMP '{run_time}' + to_microseconds(place) AS load_dttm)
            FROM accepted a JOIN ({files_sql}) ON file_path = source_file_name WHERE {new_filter}"""
        load_by_sql(duck, staged_sql)
    expected_sql = """SELECT if(m.load_dttm = halfway.load_dttm, 1, 2) AS run_no, given.id AS stored_id,
        m.* EXCLUDE (id) FROM shipment_mart m LEFT JOIN given ON given.id = m.id
        LEFT JOIN halfway ON halfway.id = m.id WHERE m.load_dttm IS DISTINCT FROM given.load_dttm"""
    actual_df = routine.run_new_files_into_standing_warehouse(spark, data_dir)
    assert_same_rows(actual_df.drop("id"), query_duckdb(duck, expected_sql))


def test_stages_only_files_with_new_content_hash(spark, data_dir, duck, expected):
    contents = dict(
        duck.sql("SELECT file_path, file_bytes FROM inbox_files").fetchall()
    )
    decision_by_digest = dict(
        duck.sql("SELECT message_id, 'seen' FROM processed_files").fetchall()
    )
    expected_rows = []
    for path, _, status, row_count in expected[1]:
        digest = hashlib.sha256(contents[path]).hexdigest()
        decision = decision_by_digest.get(digest, "new")
        decision_by_digest.setdefault(digest, "copy")
        recorded = decision == "new" and status == "success"
        expected_rows.append(
            (
                path,
                digest,
                len(contents[path]),
                decision,
                recorded,
                row_count * recorded,
            )
        )
    actual_df = deliveries.skip_processed_files(spark, data_dir)
    assert values(actual_df, *actual_df.columns) == expected_rows


def test_retries_failed_files_in_dataset(spark, data_dir, duck, expected):
    outcomes = {path: (status, row_count) for path, _, status, row_count in expected[1]}
    files_to_retry = duck.sql("""
        SELECT file_name, count(*) FILTER (status = 'failed') FROM load_log
        WHERE file_name IS NOT NULL GROUP BY ALL
        HAVING first(status ORDER BY load_ts DESC NULLS LAST, log_id DESC) = 'failed' ORDER BY ALL
    """).fetchall()
    actual_df = deliveries.retry_failed_files(spark, data_dir)
    assert values(actual_df, *actual_df.columns) == [
        (path, attempts, *outcomes.get(path, ("missing", 0)))
        for path, attempts in files_to_retry
    ]


def test_streaming_ingest_matches_batch_ingest(spark, data_dir, expected):
    staged_df = streams.stream_ingest_files(spark, data_dir)
    assert_same_rows(staged_df.drop("load_dttm"), expected[0].drop_columns("load_dttm"))
    file_names, load_times = zip(
        *set(values(staged_df, "source_file_name", "load_dttm"))
    )
    assert len(set(file_names)) == len(set(load_times) - {None}) == len(file_names)


def test_streaming_load_writes_one_mart_row_per_shipment(
    spark, data_dir, duck, expected
):
    duck.register("accepted", expected[0])
    mart = streams.stream_files_to_mart(spark, data_dir).toArrow()
    duck.register("mart", mart)
    counts_sql = f"""SELECT {warehouse_sql.SHIPMENT_KEY_SQL}, count(*) AS reports,
        count(DISTINCT source_file_name) AS report_files FROM accepted GROUP BY ALL"""
    assert_same_rows(
        mart.drop(["arrival_date", "wagon_km", "load_dttm"]),
        query_duckdb(duck, counts_sql),
    )
    select_clause = f"SELECT {warehouse_sql.SHIPMENT_KEY_SQL}, arrival_date, wagon_km"
    assert (
        duck.sql(
            f"{select_clause} FROM mart EXCEPT {select_clause} FROM accepted"
        ).fetchall()
        == []
    )


def test_rerun_ingests_only_failed_and_modified_files(warehouse, tmp_path):
    invalid_csv = build_csv_file(report(), report(tariff="1.5"), report(volume="x"))
    valid_xlsb = xlsb_file(
        [["Дата отправления", "sender_okpo", "payer"], [45292.5, "007", " "]]
    )
    inbox = deliver(
        tmp_path / "inbox",
        {"_a.csv": invalid_csv, "b.xlsb": valid_xlsb, "copy.xlsb": valid_xlsb},
    )
    first_run_df = ingest.ingest_folder(inbox, warehouse, load_time_at(1))
    assert values(first_run_df, "file_path", "staged_rows", "error") == [
        ("_a.csv", 0, "row 2, tariff: not_whole"),
        ("b.xlsb", 1, None),
        ("copy.xlsb", 1, None),
    ]
    assert values(warehouse.read(STAGING), "load_dttm", "sender_okpo", "payer") == [
        (load_time_at(1) + 2 * MICROSECOND, "007", None),
        (load_time_at(1) + 3 * MICROSECOND, "007", None),
    ]

    deliver(Path(inbox), {"b.xlsb": xlsb_file([["sender"], ["changed"]])})
    second_run_df = ingest.ingest_folder(inbox, warehouse, load_time_at(2))
    assert values(second_run_df, "file_path", "staged_rows") == [
        ("_a.csv", 0),
        ("b.xlsb", 1),
    ]
    assert values(warehouse.read(LOAD_LOG), "log_id") == [1, 2, 3, 4, 5]


def test_file_with_only_mtime_change_is_not_restaged_and_keeps_its_ordinal(
    warehouse, tmp_path
):
    inbox = deliver(tmp_path / "inbox", {"a.csv": build_csv_file(report())})
    ingest.ingest_folder(inbox, warehouse, load_time_at(1))
    os.utime(f"{inbox}/a.csv", (0, 0))
    deliver(Path(inbox), {"b.csv": build_csv_file(report())})
    assert values(
        ingest.ingest_folder(inbox, warehouse, load_time_at(2)), "file_path"
    ) == ["b.csv"]
    version_before = warehouse.current().number
    ingest.ingest_folder(inbox, warehouse, load_time_at(3))
    ingest.ingest_new_content(inbox, warehouse, load_time_at(4))
    assert warehouse.current().number == version_before
    load_times = values(warehouse.read(STAGING), "load_dttm")
    assert load_times == [
        load_time_at(1) + MICROSECOND,
        load_time_at(2) + 2 * MICROSECOND,
    ]


def test_parquet_inbox_does_not_reread_content_of_ingested_files(warehouse, tmp_path):
    def write_packed_file(name, content):
        row = {
            "file_path": f"{name}.csv",
            "modified_at": load_time_at(0),
            "file_bytes": content,
        }
        pq.write_table(pa.Table.from_pylist([row]), f"{inbox}/{name}.parquet")

    inbox = deliver(tmp_path / "packs.parquet", {})
    write_packed_file("a", build_csv_file(report()).encode())
    ingest.ingest_folder(inbox, warehouse, load_time_at(1))
    write_packed_file("a", 0.5)  # Reading this as bytes would raise
    write_packed_file("b", build_csv_file(report()).encode())
    assert values(
        ingest.ingest_folder(inbox, warehouse, load_time_at(2)), "file_path"
    ) == ["b.csv"]


def test_empty_inbox_is_a_noop(warehouse, tmp_path):
    version_before = warehouse.current().number
    assert (
        ingest.deliver_to_mart(
            deliver(tmp_path / "inbox", {}), warehouse, load_time_at(1)
        )
        == {}
    )
    assert warehouse.current().number == version_before


def test_failure_during_staging_commits_nothing(warehouse, tmp_path, monkeypatch):
    inbox = deliver(tmp_path / "inbox", {"a.csv": build_csv_file(report())})
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(ingest, "_append_log", lambda *_: 1 / 0)
        ingest.ingest_folder(inbox, warehouse, load_time_at(1))
    assert warehouse.read(STAGING).isEmpty() and warehouse.read(FILE_OUTCOMES).isEmpty()
    ingest.ingest_folder(inbox, warehouse, load_time_at(2))
    assert warehouse.read(STAGING).count() == 1


def test_last_file_by_name_takes_precedence_and_rerun_is_idempotent(
    warehouse, tmp_path
):
    files = {
        "b.csv": build_csv_file(report(wagon_km=2)),
        "a.csv": build_csv_file(report(wagon_km=1)),
    }
    inbox = deliver(tmp_path / "inbox", files)
    ingest.deliver_to_mart(inbox, warehouse, load_time_at(1))
    assert values(warehouse.read(MART), "wagon_km", "sender") == [(2, "Mine")]
    version_before = warehouse.current().number
    ingest.deliver_to_mart(inbox, warehouse, load_time_at(2))
    assert warehouse.current().number == version_before


def test_file_with_overlong_value_blocks_loads_until_skipped(warehouse, tmp_path):
    invalid_csv = build_csv_file(
        report(tariff=1), report(tariff=2, destination_region="x" * 61)
    )
    inbox = deliver(
        tmp_path / "inbox",
        {"a.csv": invalid_csv, "b.csv": build_csv_file(report(tariff=3))},
    )
    with pytest.raises(LoadRefused, match="a.csv"):
        ingest.deliver_to_mart(inbox, warehouse, load_time_at(1))
    with pytest.raises(LoadRefused):
        load_new_staging(warehouse)
    load_new_staging(warehouse, skip_misfits=True)
    assert values(warehouse.read(MART), "tariff") == [3]
    assert values(warehouse.read(STAGING), "tariff") == [1, 2, 3]
    excluded_df = warehouse.read(EXCLUDED_DELIVERIES)
    assert values(excluded_df, "source_file_name", "reports") == [("a.csv", 2)]
    assert load_new_staging(warehouse) == {}


def test_processed_files_deduplicates_accepted_files_by_content(warehouse, tmp_path):
    content = build_csv_file(report())
    inbox = deliver(
        tmp_path / "inbox", {"a.csv": content, "b.csv": content, "bad.csv": ""}
    )
    ingest.ingest_new_content(inbox, warehouse, load_time_at(1))
    rerun_df = ingest.ingest_new_content(inbox, warehouse, load_time_at(2))
    assert Counter(values(rerun_df, "decision", "recorded")) == {
        ("seen", False): 2,
        ("new", False): 1,
    }
    assert values(warehouse.read(PROCESSED_FILES), "filename") == ["a.csv"]
    assert warehouse.read(STAGING).count() == 1


def test_retries_only_files_whose_latest_log_entry_failed(warehouse, tmp_path):
    log_entries = [
        ("due.csv", load_time_at(1), "success"),
        ("due.csv", load_time_at(1), "failed"),
        ("fine.csv", load_time_at(1), "success"),
        ("fine.csv", None, "failed"),
        ("gone.csv", None, "failed"),
        ("unclear.csv", load_time_at(1), "failed"),
        ("unclear.csv", load_time_at(2), None),
        (None, load_time_at(1), "failed"),
    ]
    columns = ("log_id", "file_name", "load_ts", "status")
    store_rows(
        warehouse,
        LOAD_LOG,
        (dict(zip(columns, (i, *entry))) for i, entry in enumerate(log_entries)),
    )
    file_names = (
        "absent from log.csv",
        "due.csv",
        "fine.csv",
        "unclear.csv",
        "unlogged.csv",
    )
    inbox = deliver(
        tmp_path / "inbox", dict.fromkeys(file_names, build_csv_file(report()))
    )
    retried_df = ingest.retry_failed(inbox, warehouse, load_time_at(3))
    assert values(retried_df, *retried_df.columns) == [
        ("due.csv", 1, "success", 1),
        ("gone.csv", 1, "missing", 0),
    ]
    staged_rows = values(warehouse.read(STAGING), "source_file_name", "load_dttm")
    assert staged_rows == [("due.csv", load_time_at(3) + 2 * MICROSECOND)]
    assert warehouse.read(LOAD_LOG).count() == len(log_entries) + 1
