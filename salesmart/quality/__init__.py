"""Data quality tests, reports of failing rows, and feed delivery audits."""
