"""Data quality audits for missing, rejected and stale records."""
