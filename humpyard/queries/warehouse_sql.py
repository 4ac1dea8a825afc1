"""DuckDB reference SQL for the warehouse queries.

The ids of inserted rows are an implementation detail, so the ``MERGED_*`` statements return
``stored_id`` and omit ``id``. All tie-breaking here relies on DuckDB's NULLS LAST ordering.
"""

from collections.abc import Iterable

from humpyard.model import (
    BUSINESS_COLUMNS,
    CARGO,
    CONSIGNEE,
    DIMENSIONS,
    FACT,
    MART,
    SENDER,
    SHIPMENT_COLUMNS,
    SHIPMENT_KEY,
    STAGING,
    TEXT,
    WAGON,
    WAREHOUSE_TABLES,
    Dimension,
    Table,
)
from humpyard.queries.dashboards_sql import dashboard_panels_sql

_NULL_SAFE_EQUALS = "IS NOT DISTINCT FROM"


def column_list_sql(columns: Iterable[str], alias: str = "") -> str:
    return ", ".join(f'{alias}."{name}"' if alias else f'"{name}"' for name in columns)


def _equality_condition(
    left: str, right: str, columns: Iterable[str], how: str = _NULL_SAFE_EQUALS
) -> str:
    return (
        " AND ".join(f'{left}."{name}" {how} {right}."{name}"' for name in columns)
        or "true"
    )


def shipment_key_condition(left: str, right: str) -> str:
    return _equality_condition(left, right, SHIPMENT_KEY)


def lookup_condition(dimension: Dimension) -> str:
    """Return the join condition between the staged row ``s`` and the dimension row ``d``."""
    return f"{_equality_condition('s', 'd', dimension.required, '=')} AND {_equality_condition('s', 'd', dimension.optional)}"


SHIPMENT_KEY_SQL = column_list_sql(SHIPMENT_KEY)


def _key_lookup_sql(prefix: str = "") -> str:
    foreign_key_exprs = ", ".join(f"""(
            SELECT first(
                d.id ORDER BY NOT ({_equality_condition("s", "d", dim.key)}), {column_list_sql(dim.key, "d")}, d.id
            )
            FROM {prefix}{dim.table.name} d WHERE {lookup_condition(dim)}
        ) AS {dim.foreign_key}""" for dim in DIMENSIONS)
    return f"SELECT *, {foreign_key_exprs} FROM staged_shipments s"


def _latest_dimension_rows_sql(dimension: Dimension) -> str:
    return f"""
        SELECT DISTINCT ON ({column_list_sql(dimension.key)}) * FROM staged_shipments
        ORDER BY load_dttm DESC, {column_list_sql(dimension.block)}, source_file_name
    """


def _best_reports_sql(prefix: str = "") -> str:
    return f"""
        SELECT * FROM ({_key_lookup_sql(prefix)})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {SHIPMENT_KEY_SQL} ORDER BY sender_id IS NULL, load_dttm DESC, {column_list_sql(STAGING.columns)}
        )
    """


def _dimension_joins_sql(prefix: str = "") -> str:
    return " ".join(
        f"LEFT JOIN {prefix}dim_{dim.name} d_{dim.name} ON d_{dim.name}.id = {dim.foreign_key}"
        for dim in DIMENSIONS
    )


def _denormalize_sql(prefix: str = "") -> str:
    dimension_columns = ", ".join(
        column_list_sql(dim.block, f"d_{dim.name}") for dim in DIMENSIONS
    )
    return f"""
        SELECT f.id AS fact_id, {column_list_sql(SHIPMENT_COLUMNS, "f")}, f.load_dttm, {dimension_columns}
        FROM {prefix}fact_shipments f {_dimension_joins_sql(prefix)}
    """


def _merge_sql(
    table: Table,
    source_sql: str,
    update_condition: str = "true",
    how: str = _NULL_SAFE_EQUALS,
) -> str:
    value_columns = table.columns[1:]
    match_condition = _equality_condition("t", "s", table.key, how)
    merged_columns = ", ".join(
        f'if(s.load_dttm IS NULL, t."{c}", s."{c}") AS "{c}"' for c in value_columns
    )
    return f"""
        WITH s AS MATERIALIZED ({source_sql})
        SELECT t.id AS stored_id, {merged_columns}
        FROM {table.name} t LEFT JOIN s ON {match_condition} AND t.load_dttm < s.load_dttm AND ({update_condition})
        UNION ALL
        SELECT NULL, {column_list_sql(value_columns)} FROM s
        WHERE NOT EXISTS (SELECT 1 FROM {table.name} t WHERE {match_condition})
    """


def _merge_fact_sql(prefix: str = "") -> str:
    return _merge_sql(
        FACT,
        _best_reports_sql(prefix),
        "s.sender_id IS NOT NULL OR t.sender_id IS NULL",
    )


def _merge_mart_sql(prefix: str = "") -> str:
    recency_rank = f"row_number() OVER (PARTITION BY {SHIPMENT_KEY_SQL} ORDER BY load_dttm DESC, fact_id)"
    return _merge_sql(
        MART, f"SELECT * FROM ({_denormalize_sql(prefix)}) QUALIFY {recency_rank} = 1"
    )


def _cell_totals_sql(table: Table, columns: Iterable[str]) -> str:
    null_count_expr = " + ".join(f'count(*) - count("{name}")' for name in columns)
    text_columns = (name for name in columns if table.schema[name].dataType == TEXT)
    return f"""
        {null_count_expr} AS null_cells,
        coalesce(sum(length(concat({column_list_sql(text_columns)}))), 0)::BIGINT AS text_characters
    """


MERGED_WAGONS = _merge_sql(WAGON.table, _latest_dimension_rows_sql(WAGON))
MERGED_SENDERS = _merge_sql(SENDER.table, _latest_dimension_rows_sql(SENDER))
MERGED_CONSIGNEES = _merge_sql(CONSIGNEE.table, _latest_dimension_rows_sql(CONSIGNEE))
MERGED_CARGO = _merge_sql(CARGO.table, _latest_dimension_rows_sql(CARGO))
MERGED_FACT = _merge_fact_sql()
MERGED_FACT_NULL_KEYS_DISTINCT = _merge_sql(FACT, _best_reports_sql(), how="=")
MERGED_MART = _merge_mart_sql()

BEST_SHIPMENT_REPORTS = (
    f"SELECT {column_list_sql(FACT.columns[1:])} FROM ({_best_reports_sql()})"
)

LOOKUP_DIMENSION_KEYS = f"""
SELECT {SHIPMENT_KEY_SQL}, load_dttm, source_file_name, wagon_id, sender_id, consignee_id, cargo_id
FROM ({_key_lookup_sql()})
"""

DENORMALIZE_STAR = _denormalize_sql()

_LOAD_STEPS = {
    **{
        dim.table: _merge_sql(dim.table, _latest_dimension_rows_sql(dim))
        for dim in DIMENSIONS
    },
    FACT: _merge_fact_sql("loaded_"),
    MART: _merge_mart_sql("loaded_"),
}
# WITH clause that defines a loaded_<table> CTE for the post-load state of each of the six tables.
LOADED_TABLES = "WITH " + ", ".join(f"""loaded_{table.name} AS MATERIALIZED (
        SELECT coalesce(stored_id, 1_000_000_000_000 + row_number() OVER ()) AS id, * FROM ({merge_query})
    )""" for table, merge_query in _LOAD_STEPS.items())

MERGED_MART_AFTER_LOAD = (
    f"{LOADED_TABLES} SELECT * EXCLUDE (id) FROM loaded_shipment_mart"
)

RESUME_STOPPED_LOAD = LOADED_TABLES + " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, count(*) AS total_rows,
           count(DISTINCT loaded.id) AS distinct_ids, count(*) - count(given.id) AS inserted_rows,
           count(*) FILTER (loaded.load_dttm <> given.load_dttm) AS updated_rows,
           max(loaded.load_dttm) AS newest_load
    FROM loaded_{table.name} loaded LEFT JOIN {table.name} given ON given.id = loaded.id
    """ for table in WAREHOUSE_TABLES)

_INITIAL_DIMENSION_CTES = ", ".join(f"""first_{dim.table.name} AS MATERIALIZED (
        SELECT row_number() OVER () AS id, * FROM ({_latest_dimension_rows_sql(dim)})
    )""" for dim in DIMENSIONS)
LOAD_WAREHOUSE_INITIAL = f"""
WITH {_INITIAL_DIMENSION_CTES},
     first_fact_shipments AS (SELECT 0 AS id, * FROM ({_best_reports_sql("first_")}))
SELECT * EXCLUDE (fact_id) FROM ({_denormalize_sql("first_")})
"""

STAGING_TO_DASHBOARDS = dashboard_panels_sql(LOAD_WAREHOUSE_INITIAL)

RESTORE_WAREHOUSE_SNAPSHOT = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, count(*) AS total_rows, min(id) AS min_id,
           max(id) AS max_id, max(load_dttm) AS newest_load, {_cell_totals_sql(table, table.columns)}
    FROM {table.name}
    """ for table in WAREHOUSE_TABLES)

EXPORT_STAGING_TO_DATABASE = f"""
SELECT source_file_name, load_dttm, count(*) AS loaded_rows,
       {_cell_totals_sql(STAGING, BUSINESS_COLUMNS)},
       sum(volume)::DECIMAL(20, 2) AS volume, sum(tariff)::BIGINT AS tariff
FROM staged_shipments GROUP BY source_file_name, load_dttm
"""

_DEDUPLICATED_FOREIGN_KEYS = ", ".join(f"""coalesce((
        SELECT first(twin.id ORDER BY twin.load_dttm DESC, twin.id)
        FROM {dim.table.name} d JOIN {dim.table.name} twin ON {_equality_condition("d", "twin", dim.key)}
        WHERE d.id = f.{dim.foreign_key}
    ), f.{dim.foreign_key}) AS {dim.foreign_key}""" for dim in DIMENSIONS)
COLLAPSE_REPEATED_KEYS = f"""
SELECT * REPLACE ({_DEDUPLICATED_FOREIGN_KEYS})
FROM (
    SELECT DISTINCT ON ({SHIPMENT_KEY_SQL}) * FROM fact_shipments ORDER BY sender_id IS NULL, load_dttm DESC, id
) f
"""

_CURRENT_DIMENSION_COLUMNS = ", ".join(
    f'if(d_{dim.name}.id IS NULL, m."{column}", d_{dim.name}."{column}") AS "{column}"'
    for dim in DIMENSIONS
    for column in dim.block
)
_STALE_DIMENSION_COUNT = " + ".join(
    f"(d_{dim.name}.id IS NOT NULL AND NOT ({_equality_condition('m', f'd_{dim.name}', dim.block)}))::INT"
    for dim in DIMENSIONS
)
REFRESH_STALE_MART_ROWS = f"""
SELECT m.* REPLACE ({_CURRENT_DIMENSION_COLUMNS}), {_STALE_DIMENSION_COUNT} AS stale_blocks
FROM shipment_mart m
JOIN (SELECT DISTINCT ON ({SHIPMENT_KEY_SQL}, load_dttm) * FROM fact_shipments ORDER BY id) f
    ON {shipment_key_condition("m", "f")} AND m.load_dttm = f.load_dttm
{_dimension_joins_sql()}
WHERE stale_blocks > 0
"""
