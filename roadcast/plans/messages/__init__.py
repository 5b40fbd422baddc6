"""Queries on the message topic."""
