"""Bulk text processing: access log analysis, pattern counts over landing files, and secret scanning."""
