"""Queries that run a streaming job."""
