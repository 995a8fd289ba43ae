"""Column expressions used across the lake's operators."""
