"""Data sources and sinks: delivered files, warehouse tables and databases."""
