"""Reusable DataFrame transformations and model-fitting steps, independent of table names and paths."""
