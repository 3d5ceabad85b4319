"""Runnable jobs: each takes (spark, root) and returns a DataFrame, writing what the job publishes."""
