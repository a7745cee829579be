"""Jobs over the stored tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns its result as a DataFrame; jobs that maintain tables
also write them. Beside each job is an independent DuckDB statement of what
it returns, used by the tests to check it.
"""
