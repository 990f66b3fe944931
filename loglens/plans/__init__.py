"""The analyses: lazy functions from parsed DataFrames to result DataFrames."""
