"""The study's jobs and reports.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that also write tables
accept ``out_dir``, which defaults to a new folder under Spark's checkpoint directory.
"""
