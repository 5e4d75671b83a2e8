"""Bronze layer: full raw records from both sources, partitioned by run day."""
