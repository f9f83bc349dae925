"""Runnable jobs: each takes ``(spark, path)`` of a folder of stored tables and returns a DataFrame."""
