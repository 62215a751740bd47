"""Batch jobs that write warehouse tables in dependency order."""
