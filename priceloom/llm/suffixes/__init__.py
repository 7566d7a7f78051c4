"""Remove substrings that occur in an earlier document, using a distributed merge sort of suffixes."""
