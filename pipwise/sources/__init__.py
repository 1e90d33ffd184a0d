"""Readers and writers for the trading desk's data on any file system supported by Spark."""
