"""Crawler fetch log processing: field extraction, quality gates, change detection, listings and request policies."""
