"""Scalar expression builders shared by all jobs.

Each function takes and returns Spark SQL expression strings, so the results compose inside
``selectExpr`` and ``where`` and run in the JVM.
"""
