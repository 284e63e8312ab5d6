"""Scheduled runs: staging, warehouse loads and mart refreshes over a table store."""
