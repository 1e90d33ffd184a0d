"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame and a directory for its checkpoint and tables, and resumes from that directory on
restart. Rows may arrive weeks late and must still be processed, so no job sets a watermark.
"""
