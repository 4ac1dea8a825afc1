"""On-demand repairs for stale mart rows and duplicate keys, which routine loads deliberately skip."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from humpyard.functions.keys import digest, latest_first_order, salted_join_condition
from humpyard.model import (
    DIMENSION_COLUMNS,
    DIMENSIONS,
    FACT,
    FOREIGN_KEYS,
    MART,
    SHIPMENT_KEY,
    SHIPMENT_VERSION_KEY,
    Dimension,
    exclude_columns,
)
from humpyard.operators.combine import join_null_safe
from humpyard.operators.dedup import first_per_key
from humpyard.operators.lookups import DimensionFrames
from humpyard.operators.sieve import split_by_bloom_filter
from humpyard.plans.upsert import collect_file_paths
from humpyard.scratch import Scratch
from humpyard.session import run_concurrently
from humpyard.sources.warehouse import Warehouse


def refresh_mart(warehouse: Warehouse) -> DataFrame:
    """Propagate dimension changes to existing mart rows and return the updated rows.

    Only files that contain a stale row are rewritten, and their other rows are not shuffled.
    """
    with warehouse.draft() as draft, Scratch(draft.spark) as scratch:
        row_locator = "xxhash64(_metadata.file_path, _metadata.row_index) AS place"
        mart = draft.read(MART).selectExpr(
            "*", "_metadata.file_path AS file", row_locator
        )
        patches = scratch.keep(
            find_stale_mart_rows(mart, draft.read(FACT), draft.dimensions())
        )
        candidates, _ = split_by_bloom_filter(mart, patches, ["id"])
        patched = Scratch(draft.spark).keep(_apply_mart_patches(candidates, patches))
        refreshed = patched.filter("stale_blocks > 0")
        if files := collect_file_paths(refreshed):
            _, unchanged_rows = split_by_bloom_filter(
                draft.read_files(MART, files), patches, ["id"]
            )
            draft.revise(
                MART,
                files,
                patched.filter(col("file").isin(files)),
                carried=unchanged_rows,
            )
        return refreshed.drop("file", "place")


def find_stale_mart_rows(
    mart: DataFrame, fact: DataFrame, dimensions: DimensionFrames
) -> DataFrame:
    """Return the ``id``, ``place`` and current dimension values of each stale mart row.

    Current values are in the ``new_<dimension>`` structs, which are null for unchanged dimensions.
    Mart rows are matched to fact rows on shipment key and load time. A dimension with a null or
    orphaned foreign key cannot be compared and is left unchanged. ``place`` identifies the
    physical row, which distinguishes rows with the same id.
    """
    source_facts = first_per_key(fact, SHIPMENT_VERSION_KEY, ["id"]).hint("merge")
    mart_hashes = (f"{digest(dim.block)} AS shown_{dim.name}" for dim in DIMENSIONS)
    rows = mart.selectExpr("id", "place", *SHIPMENT_VERSION_KEY, *mart_hashes)
    rows = join_null_safe(rows, source_facts, SHIPMENT_VERSION_KEY, *FOREIGN_KEYS)
    for dim in DIMENSIONS:
        current_exprs = (
            f"struct({', '.join(dim.block)}) AS block",
            f"{digest(dim.block)} AS present",
        )
        dimension_df = dimensions[dim].selectExpr("id AS member", *current_exprs)
        rows = rows.join(
            dimension_df,
            expr(salted_join_condition(dim.foreign_key, "member", ["id"])),
            "left",
        )
        patch_expr = f"if(present <> shown_{dim.name}, block, NULL) AS new_{dim.name}"
        rows = rows.selectExpr("* EXCEPT (member, block, present)", patch_expr)
    patch_columns = [f"new_{dim.name}" for dim in DIMENSIONS]
    return rows.select("id", "place", *patch_columns).dropna(
        how="all", subset=patch_columns
    )


def _apply_mart_patches(mart: DataFrame, patches: DataFrame) -> DataFrame:
    """Return all ``mart`` rows with patches applied; ``stale_blocks`` counts changed dimensions."""
    patched_exprs = (
        f"if(new_{dim.name} IS NULL, {name}, new_{dim.name}.{name}) AS {name}"
        for dim in DIMENSIONS
        for name in dim.block
    )
    stale_count_expr = " + ".join(
        f"if(new_{dim.name} IS NULL, 0, 1)" for dim in DIMENSIONS
    )
    return mart.join(patches.hint("merge"), ["id", "place"], "left").selectExpr(
        *exclude_columns(mart.columns, *DIMENSION_COLUMNS),
        *patched_exprs,
        f"{stale_count_expr} AS stale_blocks",
    )


def deduplicate_star(warehouse: Warehouse) -> None:
    """Deduplicate each dimension and the fact table by business key.

    A warehouse loaded without null-safe key comparisons reinserts keys containing a null on every
    run. Each dimension keeps its latest row, and the fact's foreign keys are remapped to it. The
    fact table prefers a row with a sender, then the latest. All five tables are committed
    atomically.
    """
    with warehouse.draft() as draft:
        order = ["sender_id IS NULL", *latest_first_order("id")]
        fact = first_per_key(draft.read(FACT), SHIPMENT_KEY, order)
        writes = []
        for dimension, dimension_df in draft.dimensions().items():
            deduplicated_df = first_per_key(
                dimension_df, dimension.key, latest_first_order("id")
            )
            fact = _remap_foreign_keys(fact, dimension, dimension_df, deduplicated_df)
            writes.append(partial(draft.replace, dimension.table, deduplicated_df))
        run_concurrently(draft.spark, [partial(draft.replace, FACT, fact), *writes])


def _remap_foreign_keys(
    fact: DataFrame,
    dimension: Dimension,
    dimension_df: DataFrame,
    deduplicated_df: DataFrame,
) -> DataFrame:
    foreign_key = dimension.foreign_key
    id_mapping = (
        join_null_safe(
            dimension_df,
            deduplicated_df.withColumnRenamed("id", "survivor"),
            dimension.key,
            "survivor",
        )
        .filter("id <> survivor")
        .selectExpr("id AS loser", "survivor")
    )
    return fact.join(
        id_mapping, expr(salted_join_condition(foreign_key, "loser", ["id"])), "left"
    ).selectExpr(
        f"* EXCEPT ({foreign_key}, loser, survivor)",
        f"coalesce(survivor, {foreign_key}) AS {foreign_key}",
    )
