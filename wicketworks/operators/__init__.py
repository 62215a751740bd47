"""Generic DataFrame operators with no cricket-specific logic."""
