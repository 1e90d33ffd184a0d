"""Analyses implemented as DataFrame transformations, grouped by domain."""
