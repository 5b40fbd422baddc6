"""Model configuration that must be consistent between training and forecasting."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

# These settings are saved with each model because they are needed to interpret its weights.
MODEL_SETTINGS = (
    "lags",
    "train_fill",
    "serve_fill",
    "intercept",
    "class_width",
    "n_classes",
    "free_above",
)


@dataclass(frozen=True)
class Recipe:
    """Configuration for features, speed classes, model training and the free-flow threshold.

    Attributes:
        lags: Minutes of history in a feature vector.
        lookback_minutes: Minutes of history that a training run reads before its last minute.
        train_fill: Fill value for missing speeds in training.
        serve_fill: Fill value for missing speeds in serving. It differs from ``train_fill`` by default because
            existing models are served that way; for new deployments, make the two equal.
        intercept: Whether to append a constant 1 to each vector. Without it, scaling all speeds never changes the class.
        class_width: Width of a speed class in km/h.
        n_classes: Number of speed classes; the last has no upper bound.
        free_above: Classes above this one are free-flowing.
        train_percent: Probability, in percent, that a sample is assigned to the training set.
        seed: Seed for the train/test split.
        min_accuracy: A model is accepted if its held-out accuracy is strictly above this.
    """

    lags: int = 3
    lookback_minutes: int = 60
    train_fill: float = -1.0
    serve_fill: float = 60.0
    intercept: bool = False
    class_width: int = 10
    n_classes: int = 7
    free_above: int = 3
    train_percent: int = 70
    seed: int = 11
    min_accuracy: float = 0.7

    def __post_init__(self) -> None:
        if not 1 <= self.lags <= self.lookback_minutes:
            raise ValueError("lags must lie between 1 and lookback_minutes")
        if self.n_classes < 2 or self.class_width < 1:
            raise ValueError(
                "there must be two or more speed classes, at least 1 km/h wide"
            )
        if not 0 <= self.train_percent <= 100:
            raise ValueError("train_percent must lie between 0 and 100")

    def saved(self) -> str:
        """Serialize the ``MODEL_SETTINGS`` fields to JSON."""
        return json.dumps(
            {
                name: type(getattr(Recipe, name))(getattr(self, name))
                for name in MODEL_SETTINGS
            }
        )

    def restored(self, settings_json: str) -> Recipe | None:
        """Return a copy of this recipe with the serialized settings applied, or ``None`` if they are invalid."""
        try:
            settings = {
                name: type(getattr(Recipe, name))(json.loads(settings_json)[name])
                for name in MODEL_SETTINGS
            }
            return replace(
                self,
                lookback_minutes=max(self.lookback_minutes, settings["lags"]),
                **settings,
            )
        except (KeyError, TypeError, ValueError):
            return None

    @property
    def label_minutes(self) -> int:
        """The number of lookback minutes that can be labelled; the earliest are used only as features."""
        return self.lookback_minutes - self.lags + 1

    @property
    def free_speed(self) -> int:
        """The minimum mean speed classified as free-flowing."""
        return (self.free_above + 1) * self.class_width


STANDARD = Recipe()
