"""Data profiling queries for common questions when running or changing a load."""
