"""Column expressions shared by the jobs: parsing, cleaning and formatting.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's
built-in functions, so it runs inside whole-stage code generation.
"""
