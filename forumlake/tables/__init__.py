"""Warehouse tables by layer: bronze raw data, silver facts and dimensions, gold metrics and chart data."""
