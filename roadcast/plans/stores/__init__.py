"""Queries on the minute store and the forecast store."""
