"""Ready-made queries and jobs over a folder of tables.

Every query is a function ``f(spark, data_dir) -> DataFrame`` that reads the tables it needs from
``data_dir`` (``<name>.parquet`` each) and applies the operators with the documented parameters.
Where a query's result can be stated in plain SQL, the module carries that SQL as a constant named
``<QUERY>_SQL``; it runs on DuckDB over the same tables registered as views and serves as an
independent check of the Spark plan.
"""
