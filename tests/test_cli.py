"""End-to-end CLI tests, from input files to published SQL views."""

import json

import pytest

from humpyard.cli import main
from humpyard.model import FACT, MART
from tests.files import build_csv_file, deliver
from tests.helpers import report, store_rows, values


def test_published_views_reflect_loaded_and_withdrawn_files(spark, warehouse, tmp_path):
    inbox = deliver(
        tmp_path / "inbox",
        {"a.csv": build_csv_file(report(tariff=1), report(tariff=2))},
    )
    assert main(["run", warehouse.location, inbox, "--run-time", "2025-01-01"]) == 0
    assert main(["publish", warehouse.location, "--prefix", "cli_"]) == 0
    assert main(["check", warehouse.location]) == 0
    assert values(spark.table("cli_mart.traffic_dashboard"), "label", "tariff") == [
        ("2024-03", 3)
    ]

    deliver(tmp_path / "inbox", {"b.csv": build_csv_file(report(tariff=3))})
    assert main(["run", warehouse.location, inbox]) == 0
    assert values(spark.table("cli_mart.shipment_mart"), "tariff") == [1, 2, 3]
    assert main(["withdraw", warehouse.location, "a.csv"]) == 0
    assert values(spark.table("cli_mart.shipment_mart"), "id", "tariff") == [(3, 3)]


def test_rejected_load_and_failed_check_return_nonzero_exit_code(
    warehouse, tmp_path, capsys
):
    inbox = deliver(
        tmp_path / "inbox", {"a.csv": build_csv_file(report(departure_region="x" * 61))}
    )
    assert main(["ingest", warehouse.location, inbox]) == 0
    assert main(["load", warehouse.location]) == 1
    assert warehouse.read(MART).isEmpty()

    store_rows(warehouse, FACT, [report(id=1, cargo_id=5), report(id=2)])
    assert main(["check", warehouse.location]) == 1
    assert json.loads(capsys.readouterr().out) == {
        "repeated_keys": 1,
        "dangling_keys": 1,
    }


def test_check_on_missing_warehouse_raises_and_creates_nothing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        main(["check", str(tmp_path / "mistyped")])
    assert not list(tmp_path.iterdir())
