"""Readers for landing tables and uploaded workbooks."""
