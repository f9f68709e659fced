"""Report metrics for the dashboard card and map, and by date, country and place."""
