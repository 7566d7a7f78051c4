"""A document quality classifier that learns passage importance from document-level labels."""
