"""Spark-native analytics for hourly weather forecasting, incident analytics and
imbalanced binary classification.

Every operator is a plain function over DataFrames; every job is a function of
``(spark, tables_dir)`` that reads Parquet tables named after their contents and
returns a DataFrame.  See the README for the list of jobs.
"""

__version__ = "0.1.0"
