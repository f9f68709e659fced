"""Batch jobs that load events from the feed through the bronze, silver and gold layers, and serve them."""
