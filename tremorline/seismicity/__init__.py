"""Spatiotemporal event analysis: duplicates, aftershocks, sequences and zones."""
