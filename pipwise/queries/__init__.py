"""Predefined queries. Each is a function that takes a SparkSession and a data directory."""
