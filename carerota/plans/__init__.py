"""Batch jobs, grouped by domain.

A job takes a SparkSession and a table source and returns a DataFrame. Jobs that write also take a
``target``. A ``.sql`` file of the same name defines the job's result in plain SQL.
"""
