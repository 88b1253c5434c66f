"""Ready-to-run jobs. Each takes a session and a folder of Parquet tables and returns a DataFrame.

The folder contains the six ledger tables and the landing archive. Jobs that persist data write to
a new folder under ``spark.checkpoint.dir``; they never modify their input.
"""
