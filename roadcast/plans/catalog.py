"""Look up queries and their reference SQL definitions by name."""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "messages",
    "stores",
    "samples",
    "training",
    "forecasting",
    "quality",
    "traffic",
    "network",
    "streams",
    "steps",
)

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return the public functions of each area's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"{__package__}.{area}.queries") for area in AREAS
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_definitions() -> dict[str, str]:
    """Load the reference DuckDB SQL over the input tables for each query whose result can be specified exactly.

    The SQL files are stored next to the queries and favor clarity over scalability. Tests check each query against
    its definition. The placeholder ``{{name}}`` expands to ``name.sql`` as a subquery, and ``{{name of table}}`` does
    the same with ``table`` substituted for ``minute_store``.
    """
    templates = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for area in AREAS
        for file in resources.files(f"{__package__}.{area}").iterdir()
        if file.name.endswith(".sql")
    }

    def render_template(name: str) -> str:
        return re.sub(r"\{\{(\w+)(?: of (\w+))?\}\}", render_subquery, templates[name])

    def render_subquery(match: re.Match) -> str:
        return (
            "(\n"
            + render_template(match[1]).replace(
                "FROM minute_store", f"FROM {match[2] or 'minute_store'}"
            )
            + ")"
        )

    return {
        name: render_template(name) for name in get_named_queries() if name in templates
    }
