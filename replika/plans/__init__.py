"""Declared feeds, planning datasets, reports and the replication runs."""
