"""Data sources and sinks: tables, CSV files, the HN API and databases."""
