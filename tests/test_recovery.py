"""Jobs return the same rows when shuffle output is lost mid-run, as happens on executor loss."""

import pytest

from humpyard.queries import insights, staging, warehouse
from tests.helpers import assert_ids_kept, assert_same_rows, query_duckdb
from tests.statements import EXACT_QUERIES, MERGE_QUERIES


@pytest.mark.parametrize(
    "run", [staging.dedup_and_number_staging, insights.sender_volume_concentration]
)
def test_row_numbering_recovers_from_shuffle_loss(
    spark, data_dir, duck, losing_shuffles, run
):
    with losing_shuffles():
        result = run(spark, data_dir).toArrow()
    assert_same_rows(result, query_duckdb(duck, EXACT_QUERIES[run]))


def test_merge_recovers_from_shuffle_loss(spark, data_dir, duck, losing_shuffles):
    with losing_shuffles():
        fact_df = warehouse.upsert_shipment_fact(spark, data_dir)
    assert_same_rows(
        fact_df.drop("id"),
        query_duckdb(duck, MERGE_QUERIES[warehouse.upsert_shipment_fact]),
    )
    assert_ids_kept(fact_df)
