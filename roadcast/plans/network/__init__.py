"""Queries on relationships between monitors."""
