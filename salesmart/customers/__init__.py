"""Customer value metrics, duplicate detection and identity resolution."""
