"""Text preprocessing for LLM training: filtering, deduplication, mixing, formatting and packing.

Operators take and return DataFrames. They read only the columns listed in their docstrings, so
other columns may have any name. Nothing else in the library depends on this subpackage.
"""
