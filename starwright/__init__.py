"""Starwright: build, maintain, validate and report on a star schema with PySpark."""

__version__ = "0.1.0"
