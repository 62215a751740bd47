"""A Spark warehouse that builds a star schema and reports from ball-by-ball cricket JSON documents."""
