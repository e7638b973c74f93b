"""Read the feeds and the city list with their declared schemas."""
