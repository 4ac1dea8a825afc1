"""Tests for how often loads scan their input and the stored tables."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from humpyard.model import STAGING
from humpyard.plans import backfill
from tests.helpers import assert_same_rows, make_df, report


@pytest.fixture
def staged(spark, tmp_path):
    """Return a factory that writes rows to a single-file staging table and reads it back."""

    def write(rows):
        make_df(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/staged")
        return spark.read.schema(STAGING.schema).parquet(f"{tmp_path}/staged")

    return write


@pytest.fixture
def offered(monkeypatch):
    """Stub ``load_warehouse`` to record each backfill load's reports, input files and input row count."""
    loads = []

    def record_load(reports_df, _warehouse):
        loads.append(
            (
                reports_df.toArrow(),
                reports_df.inputFiles(),
                count_input_rows(reports_df),
            )
        )

    monkeypatch.setattr(backfill, "load_warehouse", record_load)
    return loads


def count_input_rows(df):
    return df.sparkSession.read.schema(df.schema).parquet(*df.inputFiles()).count()


@pytest.mark.parametrize("at_once", [2, 16])
def test_each_backfill_load_scans_only_its_own_quarter(
    spark, warehouse, staged, offered, monkeypatch, at_once
):
    monkeypatch.setattr(backfill, "PERIODS_PER_SCAN", at_once, raising=False)
    quarters = [
        [
            report(0),
            report(0),
            report(load_dttm=datetime(2025, 3, 31, 23, 59, 59, 999999)),
        ],
        [
            {"load_dttm": datetime(2025, 4, 1)},
            report(100, shipment_date=None, sender=""),
        ],
        [report(400)],
    ]
    backfill.backfill(
        staged([row for rows in reversed(quarters) for row in rows]), warehouse
    )
    for (reports, files, scanned_count), rows in zip(offered, quarters, strict=True):
        assert_same_rows(reports, make_df(spark, rows))
        assert scanned_count == len(rows)
        assert not any(Path(urlparse(file).path).exists() for file in files)


def test_backfill_does_not_copy_empty_or_single_period_history(
    warehouse, staged, offered
):
    history_df = staged([report(1), report(2)])
    assert backfill.backfill(history_df.filter("false"), warehouse) == {}
    assert backfill.backfill(history_df, warehouse) == {date(2025, 1, 1): True}
    assert backfill.backfill(history_df, warehouse) == {}
    assert [files for _, files, _ in offered] == [history_df.inputFiles()]
