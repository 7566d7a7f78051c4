"""Physical plan inspection for checking a query before running it at scale."""
