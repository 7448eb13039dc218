"""Cluster runtime utilities: shared scratch storage and size estimates for query planning."""
