"""Runnable jobs: each takes a Spark session and the folder holding the input
tables, and returns its result as a DataFrame."""
