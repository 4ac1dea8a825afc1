"""Helpers for building test DataFrames and comparing results. All sample values are synthetic."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from humpyard.model import STAGING, WAREHOUSE_TABLES
from humpyard.queries.warehouse_sql import LOADED_TABLES


def load_time_at(day):
    """Return the load timestamp ``day`` days after 2025-01-01."""
    return datetime(2025, 1, 1) + timedelta(days=day)


def report(day=1, **changes):
    """Build a staged report loaded on ``day``, with defaults that resolve in every dimension."""
    return {
        "shipment_date": date(2024, 3, 4),
        "wagon_number": 50000001,
        "document_number": "D1",
        "volume": Decimal("61.50"),
        "tariff": 1000,
        "wagon_km": 700,
        "cargo_code": 11,
        "cargo_name": "coal",
        "departure_country": "North",
        "departure_region": "Hills",
        "departure_station_sng": "Pit",
        "departure_station_sng_code": 1,
        "departure_station_rus": "Pit",
        "departure_station_rus_code": 1,
        "sender": "Mine",
        "sender_okpo": "00000017",
        "payer": "Mine",
        "destination_country": "South",
        "destination_station_sng": "Port",
        "destination_station_sng_code": 2,
        "destination_station_rus": "Port",
        "destination_station_rus_code": 2,
        "receiver": "Harbour",
        "receiver_okpo": "00000023",
        "wagon_type_group": "open",
        "wagon_type": "open-1",
        "load_dttm": load_time_at(day),
        "source_file_name": f"day{day}.csv",
    } | changes


def make_df(spark, rows, table=STAGING):
    """Create a DataFrame from dicts using the table's schema; missing columns are null."""
    schema = to_arrow_schema(table.schema)
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), schema), table.schema)


def store_rows(warehouse, table, rows):
    with warehouse.draft() as draft:
        draft.replace(table, make_df(warehouse.spark, rows, table))


def values(df, *columns):
    """Collect the values of one column, or tuples of several, sorted with nulls last."""
    rows = sorted(map(tuple, df.select(*columns).collect()), key=_nulls_last_key)
    return [row[0] for row in rows] if len(columns) == 1 else rows


def query_duckdb(duck, sql):
    return pa.table(duck.sql(sql).arrow())


def load_by_sql(duck, staging_sql):
    """Run the reference SQL load on a query's rows, updating DuckDB's six warehouse tables."""
    duck.register("staged_shipments", query_duckdb(duck, staging_sql))
    for table in WAREHOUSE_TABLES:
        id_expr = f"coalesce(stored_id, id + (SELECT coalesce(max(id), 0) FROM {table.name})) AS id"
        result = query_duckdb(
            duck,
            f"{LOADED_TABLES} SELECT * REPLACE ({id_expr}) FROM loaded_{table.name}",
        )
        duck.register(table.name, result.select(table.columns))


def assert_same_rows(actual, expected):
    """Assert that column names, order and types match, and that rows match in any order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_values = Counter(_to_tuples(actual, exact_cols))
    expected_values = Counter(_to_tuples(expected, exact_cols))
    assert (
        list(actual_values - expected_values)[:3],
        list(expected_values - actual_values)[:3],
    ) == ([], [])
    sort_keys = [(name, "ascending") for name in exact_cols]
    for name in float_cols:
        actual_values = actual.sort_by(sort_keys)[name]
        expected_values = expected.sort_by(sort_keys)[name]
        assert (
            actual_values.is_null().to_pylist() == expected_values.is_null().to_pylist()
        )
        np.testing.assert_allclose(
            actual_values.to_numpy(), expected_values.to_numpy(), rtol=1e-9, atol=1e-12
        )


def assert_ids_kept(merged_df):
    """Assert that existing rows keep their IDs and inserted rows get unique, higher IDs."""
    rows = values(merged_df, "id", "stored_id")
    stored_ids = [stored_id for _, stored_id in rows if stored_id is not None]
    assert len({row_id for row_id, _ in rows if row_id is not None}) == len(rows)
    assert [row_id for row_id, _ in rows[: len(stored_ids)]] == stored_ids


def _to_tuples(table, columns):
    return zip(*(table[name].to_pylist() for name in columns))


def _nulls_last_key(row):
    return [(value is None, value) for value in row]
