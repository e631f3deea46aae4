"""Graph algorithms on edge DataFrames with non-null bigint ``source`` and ``target`` columns.

They operate on edges and per-node aggregates, so a high-degree node is spread across tasks like any
other hot key. Iterative algorithms checkpoint their state to scratch storage.
"""
