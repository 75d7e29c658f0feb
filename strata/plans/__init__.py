"""Domain analyses. Each module holds DataFrame functions (inputs are DataFrames), job
functions ``run_<name>(spark, tables_dir)`` that read the Parquet tables and perform the
job's writes, and, where a query's result can be stated in SQL, a reference statement
``<NAME>_SQL`` over views named after the tables, used by the tests."""
