"""Credential detection using regex patterns and formats learned from labelled examples."""
