"""Queries that build features and samples."""
