"""Data quality audits for the feed, the landed files and the loaded layers."""
