"""Change history for dimensions, prices and reported sales."""
