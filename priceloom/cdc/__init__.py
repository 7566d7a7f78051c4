"""Change data capture (CDC) for the offers table: decoding, replication and reconciliation."""
