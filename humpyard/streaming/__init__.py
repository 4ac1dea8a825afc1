"""Structured Streaming jobs that incrementally update warehouse tables from files and reports."""
