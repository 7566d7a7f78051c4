"""Transform a marketplace event log into normalized tables, version histories, a star schema and reports."""
