"""Whole jobs that read the feed and write the warehouse: batch, incremental and retried
loads, purges and compaction of the brand tables."""
