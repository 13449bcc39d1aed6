"""Dataset-agnostic scorecard workflow steps. Each takes DataFrames and writes to a folder."""
