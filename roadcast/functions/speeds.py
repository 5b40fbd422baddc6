"""Column expressions for mean speed, speed classes and congestion status."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, try_divide, when

from roadcast.recipe import STANDARD, Recipe


def mean_speed(
    speed_sum: Column | str = "speed_sum", vehicle_count: Column | str = "vehicle_count"
) -> Column:
    """Compute the mean speed; null if there are no vehicles. Only totals are stored and aggregated, never means."""
    return try_divide(speed_sum, vehicle_count)


def speed_class(speed: Column, recipe: Recipe = STANDARD) -> Column:
    """Bin a speed into its class, preserving nulls."""
    max_class = recipe.n_classes - 1
    return (
        when(speed >= max_class * recipe.class_width, max_class)
        .otherwise(floor(speed / recipe.class_width))
        .cast("int")
    )


def class_midpoint(speed_class: Column, recipe: Recipe = STANDARD) -> Column:
    """Return the midpoint speed of a class."""
    return (speed_class + 0.5) * recipe.class_width


def is_free_flowing(speed_class: Column, recipe: Recipe = STANDARD) -> Column:
    return speed_class > recipe.free_above


def is_congested(speed: Column, recipe: Recipe = STANDARD) -> Column:
    return speed < recipe.free_speed
