"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t \r\n",
    "?!",
    "x",
    "\x00",
    "É😀中 ß\u00a0İ",
]
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "version",
    "row",
    "salt",
    "node",
    "group",
    "start",
    "line",
    "found",
    "count",
    "part",
    "a.b",
]


def make_df(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a three-partition DataFrame (``doc_id`` and ``text`` by default) with ``CONFLICTING_COLUMNS`` added."""
    schema = pa.schema(column_types or {"doc_id": pa.int64(), "text": pa.string()})
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    return df.repartition(3).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )


def preserves_extra_columns(result: DataFrame) -> bool:
    return result.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).distinct().collect() == [("extra",) * len(CONFLICTING_COLUMNS)]


def read_parquet_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnoé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def min_component_ids(
    node_ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
