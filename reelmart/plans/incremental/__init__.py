"""Idempotent jobs that update a stored warehouse in place.

If a job's table does not exist in ``target`` yet, it is first copied from ``source``.
"""
