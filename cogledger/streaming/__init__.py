"""Structured Streaming jobs that incrementally update stored tables.

Results are independent of arrival order, micro-batch boundaries and restarts.
"""
