"""Product catalog jobs: category hierarchy, document queries, pagination, exports and updates."""
