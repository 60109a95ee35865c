"""Named queries. Each is a function of `(spark, data_dir)` that runs an operator or a job on the input tables.

Jobs that produce output write it to a new scratch folder and return the written data.
"""
