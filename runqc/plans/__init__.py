"""Whole jobs: each takes a Spark session and a warehouse folder and returns a DataFrame."""
