"""Domain transforms: each takes and returns DataFrames."""
