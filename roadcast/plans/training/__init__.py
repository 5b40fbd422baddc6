"""Queries that fit and publish models."""
