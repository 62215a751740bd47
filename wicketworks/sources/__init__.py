"""Data sources: the landing zone, warehouse tables and Parquet extracts."""
