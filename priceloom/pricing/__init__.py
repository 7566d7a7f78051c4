"""Reports and time series analyses of scraped price snapshots."""
