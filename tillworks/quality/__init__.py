"""Data quality checks: rows rejected by cleaning, source profiling and reconciliation."""
