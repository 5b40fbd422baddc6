"""Queries on the quality of models and forecasts."""
