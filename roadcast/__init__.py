"""Road-monitor analytics and next-minute congestion forecasts on Apache Spark."""

from roadcast.recipe import STANDARD, Recipe

__all__ = ["STANDARD", "Recipe"]
