"""Column expressions for the warehouse's business rules.

Each function takes the names of its input columns and returns built-in Spark expressions, so the
rules run inside generated JVM code wherever they are used.
"""
