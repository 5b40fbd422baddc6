"""Queries on traffic conditions and monitor health."""
