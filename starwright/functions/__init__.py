"""Column expressions shared across jobs: keys, dates and strict string parsing."""
