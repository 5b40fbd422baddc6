"""Model registry that stores model versions and a pointer to each target's serving model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.operators import models
from roadcast.recipe import STANDARD, Recipe
from roadcast.runtime import staged_with_count
from roadcast.sources.tables import KeyedTable, SnapshotTable, empty_dataframe


class SavedModels(KeyedTable):
    """All saved model versions. ``neighbors`` and ``recipe`` record the training configuration, if known."""

    schema = (
        "target_id string, version string, model_id bigint, trained_at timestamp, accuracy double, "
        "weights array<double>, neighbors array<string>, recipe string"
    )
    key = ["target_id", "version", "model_id"]


class ModelRegistry:
    """A registry backed by a directory containing the ``models`` and ``pointers`` tables.

    Each pointer includes a copy of the model it references. Forecasting, which loads models every minute, therefore
    reads one row per target regardless of how many versions are stored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.models = SavedModels(spark, f"{path}/models")
        self.pointers = SnapshotTable(spark, f"{path}/pointers")
        self._no_models = empty_dataframe(spark, SavedModels.schema)

    def save(self, trained_models: DataFrame, recipe: Recipe = STANDARD) -> None:
        """Save models that meet the acceptance criteria as new versions, skipping any that are already saved."""
        self.models.upsert(
            models.accepted(trained_models, recipe).join(
                self.models.writes(), SavedModels.key, "left_anti"
            )
        )

    def publish(self, trained_models: DataFrame, recipe: Recipe = STANDARD) -> None:
        """Save the accepted models, then promote the latest for each of their targets. Other pointers are unchanged.

        Saving first ensures that an interruption never leaves a dangling pointer, and a rerun writes only what is
        missing. All pointers are updated in one atomic commit.
        """
        self.save(trained_models, recipe)
        serving_models = self.current()
        latest_models = models.current(trained_models, recipe).to(self.models.fields)
        updates, n_updates = staged_with_count(
            latest_models.join(serving_models, SavedModels.key, "left_anti")
        )
        if n_updates:
            self.pointers.replace(
                updates.unionByName(
                    serving_models.join(updates, "target_id", "left_anti")
                )
            )

    def current(self) -> DataFrame:
        """Return each target's serving model. The same DataFrame object is returned until a pointer changes."""
        serving_models = self.pointers.read()
        return self._no_models if serving_models is None else serving_models
