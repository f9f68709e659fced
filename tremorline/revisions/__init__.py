"""Event revisions and their impact on stored metrics."""
