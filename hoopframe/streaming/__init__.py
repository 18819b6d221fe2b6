"""Streaming queries that incrementally update tables from games, rankings and corrections.

Data that arrives weeks late must still be included, so no watermarks are used. Results do not
depend on input order or batching, and a query restarted with the same output directory resumes
from its checkpoint.
"""
