"""Batch analyses.

Each analysis provides a DataFrame transformation, a ``(spark, data_dir)`` entry point that applies it
to the standard tables, and, where the result can be expressed in SQL, a ``*_SQL`` reference query in
DuckDB's dialect that the tests compare it against.
"""
