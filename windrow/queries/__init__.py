"""Predefined queries over the input tables. Each is a function of `(spark, data_dir)` that returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir`; use `windrow.plans` to choose the
location. A module's companion `<module>_sql` holds equivalent DuckDB SQL, which the tests use as a reference.
"""
