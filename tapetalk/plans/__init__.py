"""Predefined queries over a folder of landed tables, each a function of ``(spark, folder)``.

They apply operators and jobs to the tables with standard parameters. Queries that write output
use a new folder under ``spark.checkpoint.dir`` and return the data read back from it.

Each module has a companion ``_sql`` module with equivalent DuckDB SQL under the same names in
upper case. The tests check that both produce the same results.
"""
