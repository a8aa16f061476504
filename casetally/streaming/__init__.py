"""Structured Streaming jobs that incrementally update stored tables as reports, files and corrections arrive."""
