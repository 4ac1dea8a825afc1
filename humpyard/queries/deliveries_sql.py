"""DuckDB reference SQL for the inbox listing. Decoding the files has no SQL equivalent."""

DISCOVER_FILES = """
SELECT file_path, split_part(file_path, '.', -1) AS file_format,
       octet_length(file_bytes) AS file_size, row_number() OVER (ORDER BY file_path) AS ordinal
FROM inbox_files
WHERE file_path NOT LIKE '%/%' AND file_path LIKE '%.%'
  AND file_format IN ('xlsb', 'xlsx', 'xls', 'csv')
"""
