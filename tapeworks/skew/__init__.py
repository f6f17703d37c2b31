"""Skew-resistant ordered computations over groups that may be too large for one task.

A window partitioned by symbol sorts all of a symbol's trades in one task, and one symbol can
account for a third of the market. These functions return exactly the same results as such a
window, but split large groups into slices that are processed in parallel.
"""
