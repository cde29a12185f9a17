"""End-to-end jobs, organised into one package per domain.

A job takes a SparkSession and paths, and writes its results under an output directory. A query
takes a SparkSession and a directory of the standard tables and returns a DataFrame; if it runs a
job, that job writes to a new directory under ``spark.checkpoint.dir``. Each package's ``sql`` module
holds DuckDB reference SQL for its exact queries, which the tests use to verify the results.
"""
