"""Predefined jobs. Each takes a SparkSession and a landing folder and returns a DataFrame.

Jobs that write data also accept an `output` location. It defaults to a scratch folder on shared storage,
which is kept until the application exits. `sql/` contains plain SQL equivalents of most results.
"""
