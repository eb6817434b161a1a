"""Jobs and reports for the four licensing systems.

Each module has two layers. Job functions take DataFrames and destinations, so they work with any source.
Entry points that take ``(spark, data_dir)`` run those jobs on a directory of Parquet tables and write any output
to a new directory in the shared workspace.

A ``.sql`` file next to a module is the reference query (DuckDB dialect) for the function of the same name.
The SQL is only run by the tests, which compare the two results.
"""
