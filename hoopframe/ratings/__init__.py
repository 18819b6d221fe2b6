"""Iterative algorithms that compute team ratings and groupings from the matchup graph.

Each iteration runs a join and an aggregation over all seasons at once, and writes its result to
the shared checkpoint directory. Losing an executor therefore costs at most part of one iteration.
"""
