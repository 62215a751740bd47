"""Data quality checks: constraints, reconciliation and changes in source data."""
