"""Readers for the raw inputs of the lake."""

from gridlake.sources.tables import input_glob, nan_to_null, read_input

__all__ = ["input_glob", "nan_to_null", "read_input"]
