"""Loads that span multiple tables or days: full refreshes, daily batches and backfills."""
