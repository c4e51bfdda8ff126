"""Predefined jobs. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write data use scratch space and leave the data directory unchanged. For a persistent
warehouse, export or stream, use `cyclewatch.warehouse` and `cyclewatch.streaming` directly.
"""
