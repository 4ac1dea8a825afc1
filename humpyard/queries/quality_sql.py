"""DuckDB reference SQL for the data quality and reconciliation queries."""

from humpyard.model import DIMENSIONS, WAREHOUSE_LIMITS, WAREHOUSE_TABLES
from humpyard.queries.quality import TABLES_WITH_RULES
from humpyard.queries.warehouse_sql import (
    SHIPMENT_KEY_SQL,
    column_list_sql,
    lookup_condition,
    shipment_key_condition,
)

CHECK_UNIQUE_KEYS = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, min(id) AS first_id, max(id) AS last_id,
           count(*) AS copies,
           {" AND ".join(f'"{column}" IS NOT NULL' for column in table.key)} AS violation
    FROM {table.name} GROUP BY {column_list_sql(table.key)} HAVING count(*) > 1
    """ for table in WAREHOUSE_TABLES)

CHECK_FOREIGN_KEYS = " UNION ALL ".join(f"""
    SELECT '{dim.foreign_key}' AS foreign_key, {dim.foreign_key} AS missing_id,
           count(*) AS fact_rows, min(id) AS first_fact_id
    FROM fact_shipments
    WHERE missing_id IS NOT NULL AND missing_id NOT IN (SELECT id FROM {dim.table.name})
    GROUP BY missing_id
    """ for dim in DIMENSIONS)

_DOMAIN_RULES = (
    *(
        (
            table.name,
            column,
            "max_length",
            f"length({column}) > {limit}",
            f"length({column})",
        )
        for table in TABLES_WITH_RULES
        for column, limit in WAREHOUSE_LIMITS.items()
        if column in table.columns
    ),
    (
        "load_log",
        "status",
        "allowed_values",
        "status NOT IN ('success', 'failed')",
        "NULL",
    ),
    ("processed_files", "message_id", "not_null", "message_id IS NULL", "NULL"),
    ("processed_files", "filename", "not_null", "filename IS NULL", "NULL"),
    ("processed_files", "file_size", "not_null", "file_size IS NULL", "NULL"),
)
CHECK_DOMAINS = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name,
           count({column}) AS filled_values, count(*) FILTER ({violation_condition}) AS violations,
           max({length_expr})::INT AS longest
    FROM {table}
    """ for table, column, rule, violation_condition, length_expr in _DOMAIN_RULES)

RECONCILE_FACT_AND_MART = f"""
WITH fact AS (
    SELECT {SHIPMENT_KEY_SQL}, count(*) AS n, max(load_dttm) AS newest FROM fact_shipments GROUP BY ALL
), mart AS (
    SELECT {SHIPMENT_KEY_SQL}, count(*) AS n, max(load_dttm) AS newest FROM shipment_mart GROUP BY ALL
)
SELECT k.*, coalesce(fact.n, 0) AS fact_rows, coalesce(mart.n, 0) AS mart_rows,
       fact.newest AS fact_load, mart.newest AS mart_load,
       CASE WHEN mart.n IS NULL THEN 'missing_in_mart' WHEN fact.n IS NULL THEN 'missing_in_fact'
            WHEN mart.newest < fact.newest THEN 'mart_behind'
            WHEN mart.newest > fact.newest THEN 'mart_ahead'
            WHEN mart.n <> fact.n THEN 'copies_differ' END AS finding
FROM (SELECT {SHIPMENT_KEY_SQL} FROM fact UNION SELECT {SHIPMENT_KEY_SQL} FROM mart) k
LEFT JOIN fact ON {shipment_key_condition("k", "fact")} LEFT JOIN mart ON {shipment_key_condition("k", "mart")}
WHERE finding IS NOT NULL
"""

RECONCILE_LOAD_LOG = """
SELECT *, CASE WHEN staged_loads > 1 THEN 'loaded_twice' WHEN logged_loads = 0 THEN 'unlogged'
               WHEN logged_rows <> staged_rows THEN 'count_differs' ELSE 'ok' END AS verdict
FROM (
    SELECT staged.*, coalesce(sum(rows_inserted), 0)::BIGINT AS logged_rows,
           count(log_id) AS logged_loads
    FROM (
        SELECT source_file_name, count(*) AS staged_rows, count(DISTINCT load_dttm) AS staged_loads
        FROM staged_shipments GROUP BY ALL
    ) staged
    LEFT JOIN load_log ON file_name = source_file_name AND status = 'success'
    GROUP BY ALL
)
"""

LOOKUP_MISS_REPORT = " UNION ALL ".join(f"""
    SELECT '{dim.name}' AS dimension, date_trunc('month', load_dttm)::DATE AS load_month,
           CASE WHEN {" OR ".join(f"{column} IS NULL" for column in dim.required) or "false"}
                    THEN 'null_field'
                WHEN hits = 0 THEN 'no_match' WHEN hits = 1 THEN 'one_match'
                ELSE 'several_matches' END AS outcome,
           count(*) AS staged_rows, sum(volume)::DECIMAL(20, 2) AS volume
    FROM (
        SELECT *, (SELECT count(*) FROM {dim.table.name} d WHERE {lookup_condition(dim)}) AS hits
        FROM staged_shipments s
    )
    GROUP BY ALL
    """ for dim in DIMENSIONS)

DOUBLE_COUNTED_CORRECTIONS = """
SELECT shipment_date, wagon_number, container_number, document_number,
       count(DISTINCT (volume, tariff)) AS variants, count(*) AS fact_rows,
       max(id) FILTER (recency = 1) AS current_id,
       coalesce(sum(volume) FILTER (recency > 1), 0)::DECIMAL(20, 2) AS excess_volume,
       coalesce(sum(tariff) FILTER (recency > 1), 0)::BIGINT AS excess_tariff
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY shipment_date, wagon_number, container_number, document_number
        ORDER BY load_dttm DESC, id DESC
    ) AS recency
    FROM fact_shipments
    WHERE shipment_date IS NOT NULL AND wagon_number IS NOT NULL AND document_number IS NOT NULL
)
GROUP BY ALL HAVING variants > 1
"""
