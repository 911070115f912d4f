"""The analyses, as functions from input DataFrames to a result DataFrame."""
