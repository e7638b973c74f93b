"""A PySpark sales data mart that loads source feeds into a validated star schema and builds reports."""

__version__ = "0.1.0"
