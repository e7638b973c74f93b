"""Shared column expressions for consistent handling of keys, money, dates and text."""
