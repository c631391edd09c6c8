"""Scalar SQL expression builders.

Each function takes Spark SQL expressions as strings and returns one, for use in ``selectExpr``, ``where`` or
``pyspark.sql.functions.expr``. All of them compile to built-in expressions, so they run inside the JVM.
"""
