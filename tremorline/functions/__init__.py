"""Column expressions for timestamps, geometry, significance classes and raw GeoJSON."""
