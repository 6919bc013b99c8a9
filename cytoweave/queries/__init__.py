"""Predefined analyses with default settings.

Each query takes a SparkSession and a folder of input tables, and returns a DataFrame. Queries that
publish outputs write them to a new folder under `spark.checkpoint.dir`.
"""
