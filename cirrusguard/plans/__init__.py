"""Jobs over a data folder: each function takes ``(spark, data_dir)``, reads the exported tables it needs and
returns its result as a DataFrame.  SQL constants beside them state the expected results in plain SQL
over views named like the tables; the test suite runs them in DuckDB and compares."""
