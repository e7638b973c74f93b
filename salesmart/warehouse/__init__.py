"""Load and maintain the warehouse's raw, staging and core tables."""
