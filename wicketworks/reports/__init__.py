"""Team, innings and player statistics."""
