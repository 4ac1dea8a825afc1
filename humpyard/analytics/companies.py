"""Company analytics: sender concentration and entity resolution of registration codes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from humpyard.functions.measures import safe_divide, tonnes_or_zero
from humpyard.operators.combine import join_null_safe, union_all
from humpyard.operators.graph import connected_components
from humpyard.operators.numbering import add_row_numbers
from humpyard.scratch import Scratch

_COMPANY_COLUMN_PAIRS = (("sender_okpo", "sender"), ("receiver_okpo", "receiver"))


def sender_concentration(mart: DataFrame) -> DataFrame:
    """Rank all senders by volume and add the cumulative volume and cumulative share."""
    senders = (
        mart.filter("sender_okpo IS NOT NULL")
        .groupBy("sender_okpo")
        .agg(count("*").alias("shipments"), tonnes_or_zero().alias("volume"))
    )
    ranked = add_row_numbers(
        senders, [desc("volume"), "sender_okpo"], "place", "volume"
    )
    return ranked.select(
        *senders.columns,
        "place",
        tonnes_or_zero("cumulative_volume").alias("cumulative_volume"),
        safe_divide("cumulative_volume", "total_volume").alias("cumulative_share"),
    )


def cluster_companies(tables: Iterable[DataFrame]) -> DataFrame:
    """Cluster registration codes that share a company name, directly or transitively.

    ``tables`` can be any DataFrames with sender or receiver columns. Each ``okpo`` is returned with
    the smallest code in its cluster and the cluster size. All-zero placeholder codes are ignored.
    """
    all_pairs = union_all(_unpivot_company_names(df) for df in tables)
    pairs = Scratch(all_pairs.sparkSession).keep(
        all_pairs.filter("okpo RLIKE '[^0]'").distinct()
    )
    # Linking each code to the smallest code with the same name yields the same connected
    # components as linking all pairs.
    named_pairs = pairs.filter("name <> ''")
    min_codes = named_pairs.groupBy("name").agg(F.min("okpo").alias("anchor"))
    edges = join_null_safe(named_pairs, min_codes, ["name"], "anchor").select(
        "okpo", "anchor"
    )
    components = connected_components(edges).toDF("okpo", "root")
    member_counts = components.groupBy(expr("root AS company_okpo")).agg(
        count("*").alias("members")
    )
    companies = join_null_safe(
        pairs.select("okpo").distinct(), components, ["okpo"], "root"
    ).selectExpr("okpo", "coalesce(root, okpo) AS company_okpo")
    return join_null_safe(
        companies, member_counts, ["company_okpo"], "members"
    ).selectExpr("okpo", "company_okpo", "coalesce(members, 0) + 1 AS company_codes")


def _unpivot_company_names(df: DataFrame) -> DataFrame:
    column_pairs = [
        f"{code}, {name}" for code, name in _COMPANY_COLUMN_PAIRS if code in df.columns
    ]
    return df.selectExpr(
        f"stack({len(column_pairs)}, {', '.join(column_pairs)}) AS (okpo, name)"
    )
