"""Entry points that run each job on a dataset: a directory with one ``<table>.parquet`` per table.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The dataset is never modified.
Queries that write use a temporary warehouse, which makes them dry runs of the job on an extract.

Each ``*_sql`` module holds the DuckDB reference SQL used to test the corresponding query module.
"""
