"""Named queries: each takes a SparkSession and a directory of tables, and returns a DataFrame.

Queries that run a write job write to a new location under the cluster's shared directory and read
their result back from it. Each module has a companion `<module>_sql` module with equivalent DuckDB
SQL, which the tests use as a reference.
"""
