"""Humpyard: a PySpark warehouse for rail freight reports, from file ingestion to dashboards."""
