"""Reports built from current sales."""
