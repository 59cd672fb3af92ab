"""Schemas, table loading and the file sinks of the project."""
