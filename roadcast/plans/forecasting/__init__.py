"""Queries that serve forecast requests."""
