"""Models trained on catalog and price data, and their evaluation metrics."""
