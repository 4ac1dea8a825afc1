"""Compare query results on the full dataset with their DuckDB reference SQL."""

import pyarrow as pa
import pytest

from humpyard.model import FACT, MART, WAREHOUSE_TABLES
from humpyard.queries import (
    deliveries,
    routine,
    staging_sql,
    streams,
    warehouse,
    warehouse_sql,
)
from tests.helpers import assert_ids_kept, assert_same_rows, load_by_sql, query_duckdb
from tests.statements import EXACT_QUERIES, MERGE_QUERIES


@pytest.mark.parametrize("run", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, duck, run):
    assert_same_rows(run(spark, data_dir), query_duckdb(duck, EXACT_QUERIES[run]))


@pytest.mark.parametrize("run", MERGE_QUERIES)
def test_merge_matches_reference_sql_and_preserves_ids(spark, data_dir, duck, run):
    merged_df = run(spark, data_dir)
    assert_same_rows(merged_df.drop("id"), query_duckdb(duck, MERGE_QUERIES[run]))
    assert_ids_kept(merged_df)


def test_streaming_fact_upsert_keeps_best_report_per_shipment(spark, data_dir, duck):
    fact = streams.stream_upsert_fact(spark, data_dir).toArrow()
    assert_same_rows(
        fact.drop_columns("id"), query_duckdb(duck, warehouse_sql.BEST_SHIPMENT_REPORTS)
    )
    assert len(fact["id"].drop_null().unique()) == len(fact)


def test_skipping_invalid_files_matches_initial_load_of_valid_files(
    spark, data_dir, duck
):
    valid_rows_sql = f"""
        SELECT *, TIMESTAMP '{deliveries.RUN_TIME}' AS load_dttm
        FROM ({staging_sql.CAST_TO_STAGING_TYPES})
        ANTI JOIN ({staging_sql.OVERLONG_REGIONS_OF_ACCEPTED_FILES}) USING (source_file_name)
        WHERE file_accepted
    """
    duck.register("staged_shipments", query_duckdb(duck, valid_rows_sql))
    mart_df = warehouse.load_without_misfit_deliveries(spark, data_dir)
    assert_same_rows(mart_df, query_duckdb(duck, warehouse_sql.LOAD_WAREHOUSE_INITIAL))


def test_backfill_matches_one_sql_load_per_quarter(spark, data_dir, duck):
    duck.register("history", query_duckdb(duck, "FROM staged_shipments"))
    for table in WAREHOUSE_TABLES:
        duck.register(table.name, query_duckdb(duck, f"FROM {table.name} LIMIT 0"))
    quarter_expr = "date_trunc('quarter', load_dttm)"
    for (start,) in duck.sql(
        f"SELECT DISTINCT {quarter_expr} FROM history ORDER BY 1"
    ).fetchall():
        load_by_sql(duck, f"FROM history WHERE {quarter_expr} = '{start}'")
    mart_df = warehouse.backfill_warehouse_by_quarter(spark, data_dir)
    assert_same_rows(
        mart_df, query_duckdb(duck, "SELECT * EXCLUDE (id) FROM shipment_mart")
    )


def test_daily_loads_change_same_months_as_sql_loads(spark, data_dir, duck):
    valid_days_sql = """SELECT load_dttm::DATE FROM daily_batches GROUP BY 1
        HAVING max(greatest(length(departure_region), length(destination_region))) <= 60"""
    expected_changes = []
    for (day,) in sorted(duck.sql(valid_days_sql).fetchall()):
        for table in (FACT, MART):
            duck.register(f"old_{table.name}", query_duckdb(duck, f"FROM {table.name}"))
        load_by_sql(duck, f"FROM daily_batches WHERE load_dttm::DATE = '{day}'")
        for table in (FACT, MART):
            changed_months_sql = f"""SELECT DATE '{day}' AS load_day, '{table.name}' AS table_name,
                date_trunc('month', n.shipment_date)::DATE AS shipment_month,
                count(*) - count(o.id) AS inserted_rows,
                count(*) FILTER (n.load_dttm <> o.load_dttm) AS updated_rows,
                count(*) AS total_rows, count(n.arrival_date) AS arrived_rows
            FROM {table.name} n LEFT JOIN old_{table.name} o ON n.id = o.id
            GROUP BY ALL HAVING inserted_rows + updated_rows > 0"""
            expected_changes.append(query_duckdb(duck, changed_months_sql))
    result_df = routine.load_one_day_into_standing_warehouse(spark, data_dir)
    assert_same_rows(result_df, pa.concat_tables(expected_changes))
