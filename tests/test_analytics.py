"""Tests for report edge cases that rarely occur in realistic data, using synthetic rows.

Columns have very low cardinality, so ties, nulls, zero totals and duplicate keys are common.
"""

import random
from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from humpyard.analytics.panels import filter_shipments
from humpyard.model import (
    DATE,
    MART,
    STAGING,
    TEXT,
    TIMESTAMP,
    TONNES,
    WAREHOUSE_TABLES,
)
from humpyard.plans.load import load_warehouse
from humpyard.plans.snapshot import set_up_warehouse
from humpyard.queries import dashboards, insights, quality, staging, warehouse
from humpyard.sources.dataset import Dataset
from tests.helpers import assert_ids_kept, assert_same_rows, load_time_at, query_duckdb
from tests.statements import EXACT_QUERIES, MERGE_QUERIES

SAMPLE_VALUES_BY_TYPE = {
    DATE: [
        None,
        date(2023, 12, 31),
        date(2024, 1, 1),
        date(2024, 2, 29),
        date(2024, 12, 31),
    ],
    TEXT: [None, "", "я", "я", "я"],
    TIMESTAMP: [
        load_time_at(day) + timedelta(hours=hour)
        for day in range(4)
        for hour in range(3)
    ],
    TONNES: [None, Decimal("-1.50"), Decimal(0), Decimal("1.50")],
}
SAMPLE_NUMBERS = [None, 0, 2, 2, 2]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("crowded")
    rng = random.Random(5)
    for table in (STAGING, *WAREHOUSE_TABLES):
        rows = [
            {
                f.name: rng.choice(
                    SAMPLE_VALUES_BY_TYPE.get(f.dataType, SAMPLE_NUMBERS)
                )
                for f in table.schema
            }
            | {"id": row_id}
            for row_id in range(1, 3000 if table is STAGING else 600)
        ]
        arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(table.schema))
        pq.write_table(arrow_table, output_dir / f"{table.name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "run",
    [
        dashboards.monthly_traffic_growth,
        dashboards.daily_traffic_moving_average,
        dashboards.shipments_in_transit_daily,
        dashboards.country_flow_matrix,
        dashboards.top_cargo_per_country,
        insights.operator_market_share,
        insights.route_transit_performance,
        insights.wagon_turnaround,
        quality.double_counted_corrections,
        quality.lookup_miss_report,
        quality.reconcile_fact_and_mart,
        staging.latest_shipment_versions,
        staging.sender_attribute_history,
        warehouse.refresh_stale_mart_rows,
        warehouse.collapse_repeated_keys,
    ],
)
def test_report_matches_duckdb_on_low_cardinality_data(spark, data_dir, duck, run):
    assert_same_rows(run(spark, data_dir), query_duckdb(duck, EXACT_QUERIES[run]))


@pytest.mark.parametrize(
    "file_rows", ["0", "40"], ids=["in few files", "in many files"]
)
def test_load_matches_duckdb_on_low_cardinality_data(
    spark, data_dir, duck, configure, tmp_path, file_rows
):
    configure({"spark.sql.files.maxRecordsPerFile": file_rows})
    dataset = Dataset(spark, data_dir)
    target_warehouse = set_up_warehouse(spark, str(tmp_path), data_dir)
    load_warehouse(dataset.read(STAGING), target_warehouse)
    mart_df = warehouse.with_stored_id(dataset, target_warehouse, MART)
    assert_same_rows(
        mart_df.drop("id"),
        query_duckdb(duck, MERGE_QUERIES[warehouse.load_warehouse_incremental]),
    )
    assert_ids_kept(mart_df)


def test_omitted_filter_matches_all_rows_and_empty_filter_matches_none(spark, data_dir):
    mart_df = Dataset(spark, data_dir).read(MART)
    assert filter_shipments(mart_df).count() == mart_df.count()
    assert filter_shipments(mart_df, cargo_classes=[]).isEmpty()
    day = date(2024, 1, 1)
    filtered_df = filter_shipments(
        mart_df, first_day=day, last_day=day, shipment_categories=[""]
    )
    assert_same_rows(
        filtered_df,
        mart_df.where("shipment_date = '2024-01-01' AND shipment_category = ''"),
    )
