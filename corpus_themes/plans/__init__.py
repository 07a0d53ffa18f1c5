"""End-to-end jobs over a folder of tables.

Each public job takes ``(spark, tables_dir)`` and returns a DataFrame; the
heavy lifting lives in the operators, and these modules wire them together.
"""
