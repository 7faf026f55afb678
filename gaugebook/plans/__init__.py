"""Determine which days and months still need to be loaded. Plans are DataFrames."""
