"""Data quality checks on the source tables, to run before the jobs that depend on them."""
