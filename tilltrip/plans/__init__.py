"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

Jobs that write output also take ``output_dir``, which defaults to a new directory under the
session's ``spark.checkpoint.dir``. Jobs that take ``features_dir`` can read the prepared feature
files of an earlier run, for either feature set, instead of the input tables.
"""
