"""Batch jobs. Each takes DataFrames and an output directory, and is safe to rerun after an interruption."""
