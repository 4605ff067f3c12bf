"""Batch lookups for departure, pass and price enquiries."""
