"""Properties of the physical plans that decide how the jobs behave on a large cluster."""

import re
from collections import Counter

import pytest

from humpyard.model import CONSIGNEE, FACT, FOREIGN_KEYS, SENDER, SHIPMENT_KEY, STAGING
from humpyard.operators.lookups import look_up_foreign_keys
from humpyard.operators.merge import apply_updates, classify_changes
from humpyard.operators.star import (
    select_best_reports,
    denormalize,
    get_latest_dimension_rows,
)
from humpyard.queries import dashboards, insights, quality, staging, warehouse
from humpyard.scratch import checkpoint
from humpyard.sources.dataset import Dataset
from humpyard.sources.deliveries import read_deliveries
from humpyard.sources.inbox import open_inbox
from tests.helpers import assert_same_rows

# Scaled down so that the test dataset counts as too large to broadcast, and as skewed.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture
def data(spark, data_dir):
    return Dataset(spark, data_dir)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    df.toArrow()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


def add_null_key_skew(df, columns):
    """Set ``columns`` to null in a third of the rows, then repartition and checkpoint."""
    exprs = (f"if(hash(*) % 3 = 0, NULL, {name}) AS {name}" for name in columns)
    return checkpoint(
        df.selectExpr(f"* EXCEPT ({', '.join(columns)})", *exprs).repartition(8)
    )


@pytest.mark.parametrize(
    "run",
    [
        dashboards.traffic_over_time,
        dashboards.daily_traffic_moving_average,
        dashboards.shipments_in_transit_daily,
        dashboards.top_cargo_per_country,
        insights.sender_volume_concentration,
        quality.check_foreign_keys,
        quality.lookup_miss_report,
        staging.cast_to_staging_types,
        staging.latest_shipment_versions,
        staging.sender_attribute_history,
        warehouse.best_shipment_reports,
        warehouse.denormalize_star,
    ],
)
def test_plan_has_no_single_partition_broadcast_cartesian_or_python(
    spark, data_dir, configure, run
):
    configure(LARGE_TABLE_CONF)
    assert not re.search(
        "SinglePartition|Broadcast|Cartesian|Python",
        get_executed_plan(run(spark, data_dir)),
    )


def test_csv_files_are_decoded_inside_the_jvm(spark, data):
    df = read_deliveries(open_inbox(spark, data.inbox), ["csv"])
    assert not re.search("Python|Arrow", get_executed_plan(df))


def test_dashboards_push_down_filters_and_prune_columns(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    pushed_filters = get_executed_plan(
        dashboards.filter_shipments(spark, data_dir)
    ).partition("PushedFilters")[2]
    for condition in (
        "GreaterThanOrEqual(shipment_date",
        "In(cargo_class",
        "In(departure_country",
    ):
        assert condition in pushed_filters
    traffic_plan = get_executed_plan(dashboards.traffic_over_time(spark, data_dir))
    assert re.findall("ReadSchema: struct<(.*)>", traffic_plan) == [
        "shipment_date:date,wagon_km:bigint,volume:decimal(10,2),tariff:bigint"
    ]


def test_deduplication_applies_partial_window_limit_before_shuffle(data):
    reports_df = data.read(STAGING)
    for deduped_df in (
        get_latest_dimension_rows(reports_df, SENDER),
        select_best_reports(reports_df, data.dimensions()),
    ):
        assert re.search(
            r"Exchange .*\n.*WindowGroupLimit .*load_dttm.*Partial",
            get_executed_plan(deduped_df),
        )


def test_lookup_uses_skew_join_for_hot_key(data, configure):
    configure(LARGE_TABLE_CONF)
    reports_df = (
        add_null_key_skew(data.read(STAGING), CONSIGNEE.block).fillna("hot").fillna(1)
    )
    result_df = look_up_foreign_keys(
        reports_df, {CONSIGNEE: data.read(CONSIGNEE.table)}
    )
    assert (
        re.findall(r"SortMergeJoin\S*", get_final_plan(result_df))[0]
        == "SortMergeJoin(skew=true)"
    )


def test_lookups_join_wide_rows_once_per_dimension(data, configure):
    expected = look_up_foreign_keys(data.read(STAGING), data.dimensions()).toArrow()
    configure(LARGE_TABLE_CONF)
    result_df = look_up_foreign_keys(data.read(STAGING), data.dimensions())
    node = result_df._jdf.queryExecution().optimizedPlan()
    join_count = 0
    while node.children().nonEmpty():
        node, join_count = node.children().head(), join_count + (
            node.nodeName() == "Join"
        )
    assert join_count == 4
    assert_same_rows(result_df, expected)


def test_null_join_keys_are_spread_across_partitions_without_aqe(data, configure):
    configure(LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"})
    dimensions = {SENDER: data.read(SENDER.table)}
    for df in (
        denormalize(add_null_key_skew(data.read(FACT), FOREIGN_KEYS), dimensions),
        look_up_foreign_keys(
            add_null_key_skew(data.read(STAGING), SENDER.block), dimensions
        ),
    ):
        rows = df.selectExpr("sender_id", "spark_partition_id() AS task").collect()
        nulls_per_partition = Counter(row.task for row in rows if row.sender_id is None)
        assert max(nulls_per_partition.values()) < nulls_per_partition.total() / 4


def test_merge_handles_skewed_target_key(data, configure):
    configure(LARGE_TABLE_CONF)
    target_df = add_null_key_skew(data.read(FACT), SHIPMENT_KEY)
    source_df = data.read(FACT).dropDuplicates(list(SHIPMENT_KEY))
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        apply_updates(target_df, source_df, SHIPMENT_KEY)
    )
    assert "partial_min(load_dttm" in get_executed_plan(
        classify_changes(target_df, source_df, SHIPMENT_KEY)
    )
