"""DuckDB reference SQL for the daily operations queries."""

from humpyard.queries.dashboards_sql import dashboard_panels_sql
from humpyard.queries.quality_sql import RECONCILE_LOAD_LOG
from humpyard.queries.warehouse_sql import (
    LOAD_WAREHOUSE_INITIAL,
    MERGED_MART_AFTER_LOAD,
    shipment_key_condition,
)

DASHBOARDS_FOLLOW_LOADS = " UNION ALL ".join(
    f"SELECT '{label}' AS moment, * FROM ({dashboard_panels_sql(mart_sql, ', max(load_dttm) AS newest_load')})"
    for label, mart_sql in (
        ("before", "FROM shipment_mart"),
        ("after", MERGED_MART_AFTER_LOAD),
    )
)

WITHDRAW_DELIVERIES = f"""
WITH remaining AS MATERIALIZED (
    FROM staged_shipments WHERE source_file_name IN (
        SELECT source_file_name FROM ({RECONCILE_LOAD_LOG}) WHERE verdict IN ('ok', 'loaded_twice')
    )
),
earlier AS MATERIALIZED ({LOAD_WAREHOUSE_INITIAL}),
later AS MATERIALIZED ({LOAD_WAREHOUSE_INITIAL.replace("staged_shipments", "remaining")})
SELECT 'removed' AS change_type, e.* FROM earlier e ANTI JOIN later l ON {shipment_key_condition("e", "l")}
UNION ALL SELECT 'revised', * FROM (FROM later EXCEPT FROM earlier)
"""
