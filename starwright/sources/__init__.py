"""Data sources and sinks: extracts, incoming CSV files and the published warehouse."""
