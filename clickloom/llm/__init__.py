"""Text preparation for language model training: archiving, filtering, deduplication, mixing and formatting.

The operators take and return DataFrames; :mod:`clickloom.llm.queries` applies each to a folder of tables.
This package uses the library's shared helpers, and nothing else in the library depends on it.
"""
