"""Near-duplicate detection for embeddings using an inverted multi-index (Babenko and Lempitsky, 2012)."""
