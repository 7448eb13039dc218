"""Joins, windows and lookups that stay exact and parallel under heavy key skew."""
