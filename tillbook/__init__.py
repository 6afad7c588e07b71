"""Retail sales analytics on Spark: from raw feeds and workbooks to reports, segments and dashboards."""

__version__ = "0.1.0"
