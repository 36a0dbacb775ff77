"""Every job and report as a function of ``(spark, data_dir)`` that returns a DataFrame.

Queries never modify their data directory. Queries that write use a new scratch store under
``spark.checkpoint.dir`` and return the data read back from it.

Where a query can be expressed in plain SQL, its reference SQL follows it as a constant. The SQL
targets DuckDB and is not optimised for scale. Tests compare the Spark output against it.
"""
