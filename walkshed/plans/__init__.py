"""Batch jobs, grouped by domain.

Each job takes a SparkSession and the location of the source tables, and returns a DataFrame.
Jobs that write tables also accept ``output_dir``, which defaults to a new shared directory.
"""
