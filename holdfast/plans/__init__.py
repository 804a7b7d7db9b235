"""Batch jobs. Each takes a SparkSession and a source, and returns its main result as a DataFrame.

A source is a ``holdfast.sources.Source``, a path to a directory of Parquet tables, or a list of
these, where each table is read from the first source that contains it. Jobs that write output take
an ``output_dir``, which defaults to a new directory in the cluster's shared storage.
"""
