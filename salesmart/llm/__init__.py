"""Preparing training data for language models: extracting, filtering, deduplicating, mixing and tokenising."""
