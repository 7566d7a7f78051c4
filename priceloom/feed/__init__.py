"""The daily price feed: staging, validation, quarantine, drift alerts, core table, lake and mart.

Every job takes the feed's lines as (dt, line_no, line) and the days to load. A date range is processed in a single
pass. Output is partitioned by day, and reloading a day overwrites only that day's partitions.
"""
