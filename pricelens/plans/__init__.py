"""End-to-end jobs. Each public job takes (spark, root) and returns its result DataFrame."""
