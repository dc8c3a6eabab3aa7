"""Synthetic warehouses of any size, for load tests and for demonstrations without personal data.

Values are sampled uniformly and independently, as a deterministic function of the seed and row id.
The same arguments therefore produce the same rows on any cluster, and tasks need no coordination.
"""
