"""DuckDB reference SQL for the staging queries."""

from humpyard.functions.cells import NULL_MARKERS
from humpyard.model import (
    BUSINESS_COLUMNS,
    DATE,
    DATE_COLUMNS,
    DIMENSIONS,
    FIELDS,
    SENDER,
    STAGING,
    TEXT,
    TONNES,
    Field,
)
from humpyard.queries.warehouse_sql import (
    SHIPMENT_KEY_SQL,
    column_list_sql,
    shipment_key_condition,
)

_NUMBER_PATTERN = r"' *[+-]?[0-9]+(\.[0-9]+)? *'"
_TIME_PATTERN = "(?:[ T][0-9]{1,2}:[0-9]{2}(?::[0-9]{2})?)?"


def _parse_date_sql(column: str) -> str:
    parts = [f"regexp_extract_all({column}, '[0-9]+')[{index}]" for index in (1, 2, 3)]
    first, second, third = (f"TRY_CAST({part} AS INT)" for part in parts)
    year = f"if(length({parts[2]}) = 2, 2000 + {third}, {third})"
    excel_serial = f"floor(TRY_CAST({column} AS DECIMAL(38, 28)))"
    return f"""CASE
        WHEN regexp_full_match({column}, {_NUMBER_PATTERN})
            THEN if({excel_serial} BETWEEN -81182 AND 106751, DATE '1899-12-30' + {excel_serial}::INT, NULL)
        WHEN regexp_full_match({column}, ' *[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}{_TIME_PATTERN} *')
             AND {first} BETWEEN 1678 AND 2261
            THEN try(make_date({first}, {second}, {third}))
        WHEN regexp_full_match({column}, ' *([0-9]{{1,2}}[./-]){{2}}([0-9]{{2}}){{1,2}}{_TIME_PATTERN} *')
             AND {year} BETWEEN 1678 AND 2261
            THEN try(if(
                {second} > 12,
                make_date({year}, {first}, {second}),
                make_date({year}, {second}, {first})
            ))
    END"""


def _cell_error_sql(field: Field) -> str:
    column = f'"{field.name}"'
    if field.type in (DATE, TEXT):
        return f"if(length({column}) > {field.max_length or 'NULL'}, 'too_long', NULL)"
    return rf"""CASE
        WHEN NOT regexp_full_match({column}, {_NUMBER_PATTERN}) THEN 'not_a_number'
        WHEN {field.type != TONNES} AND regexp_matches({column}, '\.0*[1-9]') THEN 'not_whole'
        WHEN {column} IS NOT NULL AND TRY_CAST({column} AS {field.type.simpleString()}) IS NULL
            THEN 'out_of_range'
    END"""


def _cast_field_sql(field: Field) -> str:
    column = f'"{field.name}"'
    if field.type == DATE:
        return f"{_parse_date_sql(column)} AS {column}"
    cast_expr = f"TRY_CAST({column} AS {field.type.simpleString()})"
    return f"if({_cell_error_sql(field)} IS NULL, {cast_expr}, NULL) AS {column}"


_NULL_NORMALIZED_COLUMNS = ", ".join(rf"""if(
        "{name}" IN {NULL_MARKERS}
            OR "{name}" = ' ' AND regexp_matches(lower(source_file_name), '\.(xlsb|xlsx|xls)$'),
        NULL, "{name}"
    ) AS "{name}" """ for name in BUSINESS_COLUMNS)
NORMALIZE_NULL_MARKERS = (
    f"SELECT row_id, source_file_name, {_NULL_NORMALIZED_COLUMNS} FROM sheet_rows"
)

PARSE_SHIPMENT_DATES = f"""
SELECT row_id, {", ".join(f"{_parse_date_sql(name)} AS {name}" for name in DATE_COLUMNS)} FROM sheet_rows
"""

_ALL_CELL_ERRORS = " UNION ALL ".join(
    f"""SELECT row_id, '{field.name}' AS column_name, source_file_name, "{field.name}" AS raw_value,
               {_cell_error_sql(field)} AS reason FROM cells"""
    for field in FIELDS
)
_CELLS_AND_ERRORS_CTE = f"""
WITH cells AS MATERIALIZED ({NORMALIZE_NULL_MARKERS}),
     faults AS MATERIALIZED (SELECT * FROM ({_ALL_CELL_ERRORS}) WHERE reason IS NOT NULL)
"""

QUARANTINE_BAD_CELLS = f"{_CELLS_AND_ERRORS_CTE} SELECT * FROM faults"

CAST_TO_STAGING_TYPES = f"""
{_CELLS_AND_ERRORS_CTE}
SELECT row_id, source_file_name, {", ".join(map(_cast_field_sql, FIELDS))},
       (SELECT count(*) FROM faults WHERE faults.row_id = cells.row_id)::INT AS bad_cells,
       source_file_name NOT IN (SELECT source_file_name FROM faults) AS file_accepted
FROM cells
"""

OVERLONG_REGIONS_OF_ACCEPTED_FILES = f"""
{_CELLS_AND_ERRORS_CTE}
SELECT * FROM (
    SELECT row_id, unnest(['departure_region', 'destination_region']) AS column_name,
           source_file_name,
           length(unnest([departure_region, destination_region]))::INT AS value_length
    FROM cells ANTI JOIN faults USING (source_file_name)
) WHERE value_length > 60
"""

DISTINCT_REPORTS = "SELECT DISTINCT * FROM staged_shipments"

DEDUP_AND_NUMBER_STAGING = f"""
SELECT row_number() OVER (ORDER BY {column_list_sql(STAGING.columns)}) AS stg_id, * FROM ({DISTINCT_REPORTS})
"""

REFRESH_DIMENSION_CANDIDATES = " UNION ALL ".join(f"""
    SELECT '{dim.name}' AS dimension, source_file_name,
           count(DISTINCT row({column_list_sql(dim.block)}, load_dttm)) AS candidates,
           count(DISTINCT row({column_list_sql(dim.key)})) AS business_keys
    FROM staged_shipments GROUP BY source_file_name
    """ for dim in DIMENSIONS)

LATEST_SHIPMENT_VERSIONS = f"""
SELECT *, count(*) OVER shipment AS reports, min(load_dttm) OVER shipment AS first_load_dttm
FROM staged_shipments
WINDOW shipment AS (PARTITION BY {SHIPMENT_KEY_SQL})
QUALIFY row_number() OVER (shipment ORDER BY load_dttm DESC, {column_list_sql(STAGING.columns)}) = 1
"""

CLASSIFY_SHIPMENT_CHANGES = f"""
SELECT *, CASE WHEN stored_rows = 0 THEN 'insert' WHEN stored_load < staged_load THEN 'update'
               ELSE 'skip' END AS change_type
FROM (
    SELECT s.*, count(f.id) AS stored_rows, min(f.load_dttm) AS stored_load
    FROM (SELECT {SHIPMENT_KEY_SQL}, max(load_dttm) AS staged_load FROM staged_shipments GROUP BY ALL) s
    LEFT JOIN fact_shipments f ON {shipment_key_condition("s", "f")}
    GROUP BY ALL
)
"""

SENDER_ATTRIBUTE_HISTORY = f"""
WITH observed AS (
    SELECT DISTINCT ON ({column_list_sql(SENDER.key)}, load_dttm) *, row({column_list_sql(SENDER.attributes)}) AS held
    FROM staged_shipments ORDER BY {column_list_sql(SENDER.attributes)}
), changed AS (
    SELECT * FROM observed
    QUALIFY held IS DISTINCT FROM
        lag(held) OVER (PARTITION BY {column_list_sql(SENDER.key)} ORDER BY load_dttm)
)
SELECT {column_list_sql(SENDER.key)}, (row_number() OVER in_time)::INT AS version_no,
       {column_list_sql(SENDER.attributes)}, load_dttm AS valid_from,
       lead(load_dttm) OVER in_time AS valid_to
FROM changed WINDOW in_time AS (PARTITION BY {column_list_sql(SENDER.key)} ORDER BY load_dttm)
"""

LATE_REPORT_LAG = f"""
SELECT date_trunc('month', shipment_date)::DATE AS shipment_month, count(*) AS shipments,
       count(*) FILTER (first_lag <= 7) AS within_7_days,
       count(*) FILTER (first_lag <= 30) AS within_30_days,
       count(*) FILTER (loads > 1) AS reported_again,
       avg(first_lag) AS mean_first_lag, max(last_lag)::INT AS max_last_lag
FROM (
    SELECT {SHIPMENT_KEY_SQL}, min(load_dttm::DATE - shipment_date) AS first_lag,
           max(load_dttm::DATE - shipment_date) AS last_lag, count(DISTINCT load_dttm) AS loads
    FROM staged_shipments WHERE shipment_date IS NOT NULL GROUP BY ALL
)
GROUP BY ALL
"""

PROFILE_STAGING_COLUMNS = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, count(*) AS total_rows,
           count(*) - count(cell) AS null_rows, count(DISTINCT cell) AS distinct_values,
           coalesce(max(copies), 0) AS top_value_rows,
           max({"length(cell)" if field.type == TEXT else "NULL"})::INT AS max_length
    FROM (
        SELECT "{field.name}" AS cell, count(cell) OVER (PARTITION BY cell) AS copies
        FROM staged_shipments
    )
    """ for field in FIELDS)

FREQUENT_PARTIES = """
SELECT column_name, frequent_value, count(*) AS estimated_rows
FROM (
    UNPIVOT staged_shipments ON sender_okpo, receiver_okpo, payer, "operator", departure_station_sng
    INTO NAME column_name VALUE frequent_value
)
GROUP BY ALL HAVING 200 * count(*) >= (SELECT count(*) FROM staged_shipments)
"""
