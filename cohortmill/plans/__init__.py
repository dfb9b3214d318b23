"""Entry points for all jobs and reports: call `plan(spark, tables)` with a directory of Parquet tables or a `Catalog`.

A plan binds input tables to an operator or a job. Plans that write data take an `output` directory, which
defaults to a new one under `spark.checkpoint.dir`. A `.sql` file named after a plan is its equivalent
in plain SQL, and the other `.sql` files compute exact reference values for estimates, models and
logs. The tests run these queries in DuckDB.
"""
