"""Distributed alternatives to windows, percentiles and joins that would otherwise bottleneck on a single task."""
