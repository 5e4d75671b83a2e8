"""End-to-end pipelines from raw input to gold tables."""
