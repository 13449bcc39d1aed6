"""Operators that map DataFrames to DataFrames or fitted values, independent of tables and paths."""
