"""Read-only data quality checks and profiling for extracts, dimensions and facts."""
