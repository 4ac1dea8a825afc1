"""Read-only data quality checks: integrity rules, reconciliation and profiling."""
