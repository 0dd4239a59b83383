"""Named jobs: each takes (spark, tables_dir), reads the stored tables and returns a DataFrame.

Reference SQL kept beside a job states the same result in plain SQL over the
same tables (registered as views under their table names); the tests run it
on DuckDB and compare.
"""
