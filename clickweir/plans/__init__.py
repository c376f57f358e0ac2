"""Analyses defined as transformations from event DataFrames to result DataFrames, reused by streaming jobs."""
