"""Web archives in the WARC 1.1 format (ISO 28500)."""
