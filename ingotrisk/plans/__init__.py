"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

They combine the operators, models and jobs using the desk's standard settings. Queries that write
tables take an optional ``output_dir``, which defaults to a new scratch directory.
"""
