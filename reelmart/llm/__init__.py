"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, each operator takes a DataFrame with a bigint ``doc_id`` and a string
``text`` column and follows these conventions:

- Null text is treated as empty, and text is always processed in full.
- ``with_...`` functions add columns and return each input row once, including duplicates and rows
  with null IDs. A new column replaces any input column of the same name; all others are preserved.
- Empty input produces an empty result with the usual schema.
- Results are independent of partitioning and task retries.

Nothing else in the library imports this package.
"""
