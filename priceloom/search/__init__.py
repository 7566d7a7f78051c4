"""Similarity search: duplicate product detection, nearest neighbors, passage retrieval and question answering."""
