"""Runnable queries and jobs.

Each takes a SparkSession and the input table directory and returns a DataFrame. Jobs that write
results also take an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. A ``.sql`` file next to a query is an independent reference
implementation, and the tests check that both return the same result.
"""
