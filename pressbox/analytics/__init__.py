"""Baseball statistics. Every function takes DataFrames from any source and returns a DataFrame."""
