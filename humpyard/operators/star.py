"""Transformations between flat reports and the star schema's dimension, fact and mart rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from humpyard.functions.keys import (
    all_not_null,
    latest_first_order,
    salted_join_condition,
)
from humpyard.model import (
    LINEAGE_COLUMNS,
    SENDER,
    SHIPMENT_KEY,
    SHIPMENT_VERSION_KEY,
    STAGING,
    Dimension,
    exclude_columns,
)
from humpyard.operators.dedup import first_per_key, latest_per_key
from humpyard.operators.lookups import DimensionFrames, look_up_foreign_keys
from humpyard.operators.lots import (
    left_join_by_bucket,
    assign_buckets_by_period,
    estimate_bucket_count,
)
from humpyard.operators.sieve import flag_possible_duplicates, split

REPORT_TIEBREAK_COLUMNS = exclude_columns(STAGING.columns, *SHIPMENT_KEY, "load_dttm")
# Wagons on the same waybill tend to share dimension rows, so they are hashed to the same bucket.
_WAYBILL_COLUMNS = ("shipment_date", "document_number")
_WAYBILL_HASH = f"""if(
    {all_not_null(_WAYBILL_COLUMNS)}, xxhash64({", ".join(_WAYBILL_COLUMNS)}), xxhash64({", ".join(SHIPMENT_KEY)})
)"""


def get_dimension_candidates(reports: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct combinations of a dimension's columns and the lineage columns."""
    return reports.selectExpr(*dimension.block, *LINEAGE_COLUMNS).distinct()


def get_latest_dimension_rows(reports: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest version of a dimension's columns for each business key."""
    return latest_per_key(
        reports.selectExpr(*dimension.block, *LINEAGE_COLUMNS),
        dimension.key,
        (*dimension.attributes, "source_file_name"),
    )


def select_best_reports(
    reports: DataFrame, dimensions: DimensionFrames, expected_count: int | None = None
) -> DataFrame:
    """Return one report per shipment with its foreign keys, ranked by resolved sender, then recency.

    A report with an unresolved sender would have no origin data in the mart, so an older, complete
    report is preferred. Foreign keys are looked up per bucket, so a frequent sender does not cause
    skew. The number of buckets is derived from ``expected_count``, or by counting the reports.

    Tiebreak columns are only populated for reports that share a shipment key and load time, so the
    shuffles carry little more than the columns that the caller selects.
    """
    nulls_last = ", ".join(
        f"{name} IS NULL, {name}" for name in REPORT_TIEBREAK_COLUMNS
    )
    tied, unique = split(
        flag_possible_duplicates(reports, SHIPMENT_VERSION_KEY, "tied"), "tied"
    )
    # Reports with the same sender lookup key can be deduplicated early, which avoids skewed buckets.
    tied = first_per_key(
        tied.selectExpr("*", f"struct({nulls_last}) AS tie_break"),
        (*SHIPMENT_KEY, *SENDER.lookup),
        latest_first_order("tie_break"),
    )
    num_buckets = estimate_bucket_count(
        reports.sparkSession,
        reports.count() if expected_count is None else expected_count,
    )
    bucket = expr(f"int(pmod({_WAYBILL_HASH}, {num_buckets}))")
    candidates = unique.unionByName(tied, allowMissingColumns=True).withColumn(
        "lot", bucket
    )
    resolved = look_up_foreign_keys(
        candidates, dimensions, reports.withColumn("lot", bucket), num_buckets
    )
    # A shipment's rows share a bucket, so no shuffle is needed. Clustering by waybill aids compression.
    order = ["sender_id IS NULL", *latest_first_order("tie_break")]
    best_reports = first_per_key(
        resolved, (*SHIPMENT_KEY, "lot"), order, together=_WAYBILL_COLUMNS
    )
    return best_reports.drop("tie_break", "lot")


def get_latest_facts(fact: DataFrame) -> DataFrame:
    """Return the latest fact per shipment (lowest id on ties), shuffling only possible duplicates."""
    duplicates, unique = split(
        flag_possible_duplicates(fact, SHIPMENT_KEY, "is_repeated"), "is_repeated"
    )
    return unique.union(
        first_per_key(duplicates, SHIPMENT_KEY, latest_first_order("id"))
    )


def denormalize(
    fact: DataFrame, dimensions: DimensionFrames, period: Column | None = None
) -> DataFrame:
    """Left join each dimension's columns to ``fact``. Null or orphaned foreign keys yield nulls.

    Pass ``period`` if the result will be partitioned by it. Fact rows are then bucketed by period
    while still narrow, and the dimension rows are shuffled to those buckets. In that case ``fact``
    is scanned several times.
    """
    if period is not None:
        fact, num_buckets = assign_buckets_by_period(fact, period, _WAYBILL_HASH)
        # Join narrow dimensions first, since their columns are carried through the later sorts.
        by_width = sorted(dimensions, key=lambda dimension: len(dimension.block))
        lookups = {
            dim.foreign_key: _dimension_attributes_by_bucket(fact, dim, dimensions[dim])
            for dim in by_width
        }
        return left_join_by_bucket(fact, lookups, num_buckets).drop("lot")
    for dimension, dimension_df in dimensions.items():
        member_id = f"{dimension.name}_member"
        attributes = dimension_df.selectExpr(f"id AS {member_id}", *dimension.block)
        join_condition = salted_join_condition(
            dimension.foreign_key, member_id, SHIPMENT_VERSION_KEY
        )
        fact = fact.join(attributes, expr(join_condition), "left")
    return fact.drop(*(f"{dimension.name}_member" for dimension in dimensions))


def _dimension_attributes_by_bucket(
    fact: DataFrame, dimension: Dimension, dimension_df: DataFrame
) -> DataFrame:
    """Return each dimension row's columns once per bucket of ``fact`` that references the row."""
    foreign_key = dimension.foreign_key
    referenced_keys = (
        fact.filter(f"{foreign_key} IS NOT NULL").select(foreign_key, "lot").distinct()
    )
    attributes = dimension_df.selectExpr(f"id AS {foreign_key}", *dimension.block)
    return referenced_keys.join(attributes, foreign_key, "left")
