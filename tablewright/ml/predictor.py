"""A fitted predictor: a featurizer, several models and their ensemble weights."""

from __future__ import annotations

import platform
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from itertools import chain

from pyspark.ml import Model, regression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablewright import __version__
from tablewright.functions.parsing import finite_or_null
from tablewright.ml.conformal import Calibration
from tablewright.ml.features import BASE_PREDICTION_COL, Featurizer
from tablewright.operators.columns import column, require_columns
from tablewright.runtime import map_concurrently, run_concurrently
from tablewright.sources import folders

GLOBAL_MEAN = "global_mean"
ENSEMBLE = "ensemble"
FORMAT_VERSION = 3


class UnusablePredictorError(RuntimeError):
    """Raised when a saved predictor is missing, incomplete or in an unsupported format."""


@dataclass(frozen=True)
class FitSummary:
    """Row counts for a training run, plus each model's validation error and wall-clock fit time."""

    n_train: int
    n_val: int = 0
    rmse_val: dict[str, float] = field(default_factory=dict)
    fit_seconds: dict[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class Predictor:
    """An ensemble that combines its members' predictions using ``weights``.

    Each entry in ``models`` adds the outputs of its Spark ML models to the base prediction. Each
    entry in ``group_means`` predicts the mean label for the row's level in a categorical column.
    """

    label: str
    featurizer: Featurizer
    models: dict[str, list[Model]]
    weights: dict[str, float]
    summary: FitSummary
    group_means: dict[str, str] = field(default_factory=dict)
    calibration: Calibration | None = None

    @property
    def features(self) -> list[str]:
        return list(self.featurizer.kinds)

    @property
    def model_names(self) -> list[str]:
        return [GLOBAL_MEAN, *self.group_means, *self.models]

    def predict(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a finite prediction to each row of a batch or streaming DataFrame, raw or parsed."""
        require_columns(df, self.features)
        # The featurizer parses columns in place, so copy the inputs to preserve their values.
        input_copies = {
            f"_input_{i}": column(name) for i, name in enumerate(df.columns)
        }
        input_df = df.withColumns(input_copies).select(
            *input_copies, *map(column, self.features)
        )
        scored_df, predictions = self.apply_models(
            self.featurizer.transform(input_df), [ENSEMBLE]
        )
        return scored_df.select(*input_copies, predictions[ENSEMBLE]).toDF(
            *df.columns, output_col
        )

    def calibrated(self, calibration_df: DataFrame, level: float = 0.9) -> Predictor:
        """Return a copy with prediction intervals calibrated on labelled rows unseen in training."""
        error = finite_or_null(col("_prediction") - column(self.label))
        calibration = Calibration.of(
            self.predict(calibration_df, "_prediction"), error, level
        )
        return replace(self, calibration=calibration)

    def predict_range(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``range_low`` and ``range_high``. No label column is required."""
        if self.calibration is None:
            raise UnusablePredictorError("Only a calibrated predictor gives ranges")
        low, high = self.calibration.bounds(col("prediction"))
        return self.predict(df).withColumns({"range_low": low, "range_high": high})

    def apply_models(
        self, features_df: DataFrame, names: Iterable[str]
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Score featurized rows with the named models; return the DataFrame and prediction columns."""
        names = list(names)
        required_models = {*names, *(self.weights if ENSEMBLE in names else ())}
        predictions = {GLOBAL_MEAN: lit(self.featurizer.label_mean)}
        predictions |= {
            n: self.featurizer.group_mean(c) for n, c in self.group_means.items()
        }
        for name in sorted(required_models & self.models.keys()):
            predictions[name] = col(BASE_PREDICTION_COL)
            for model in self.models[name]:
                features_df = model.transform(features_df)
                predictions[name] += column(model.getPredictionCol())
        if ENSEMBLE in names:
            predictions[ENSEMBLE] = sum(
                predictions[n] * w for n, w in self.weights.items()
            )
        return features_df, {name: predictions[name] for name in names}

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save to a folder that does not already contain a predictor.

        The manifest is written last and acts as the commit marker.
        """
        model_entries = {name: [] for name in self.models}
        save_tasks = []
        for name, stages in self.models.items():
            for model in stages:
                path = f"models/{len(save_tasks)}"
                model_entries[name].append({"path": path, "type": type(model).__name__})
                save_tasks.append(partial(model.save, f"{folder}/{path}"))
        run_concurrently(
            spark, partial(self.featurizer.save, spark, folder), *save_tasks
        )
        manifest = {
            "format_version": FORMAT_VERSION,
            "library_version": __version__,
            "spark_version": spark.version,
            "python_version": platform.python_version(),
            "platform": platform.platform(),
            "label": self.label,
            "features": self.featurizer.kinds,
            "has_levels": bool(self.featurizer.levels.columns),
            "models": model_entries,
            "group_means": self.group_means,
            "weights": self.weights,
            "summary": asdict(self.summary),
            "calibration": self.calibration and asdict(self.calibration),
        }
        folders.write_json(spark, f"{folder}/manifest.json", manifest)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Predictor:
        """Load a saved predictor, raising if it is incomplete or has a different format version."""

        def require_paths(*paths: str) -> None:
            for path in paths:
                if not folders.exists(spark, f"{folder}/{path}"):
                    raise UnusablePredictorError(
                        f"{folder} is incomplete: it lacks {path}"
                    )

        def load_stages(stages: list[dict[str, str]]) -> list[Model]:
            return [
                getattr(regression, s["type"]).load(f"{folder}/{s['path']}")
                for s in stages
            ]

        require_paths("manifest.json", "features.json")
        manifest = folders.read_json(spark, f"{folder}/manifest.json")
        if manifest.get("format_version") != FORMAT_VERSION:
            raise UnusablePredictorError(
                f"{folder} has format {manifest.get('format_version')}, not {FORMAT_VERSION}"
            )
        model_entries = manifest["models"]
        for stage in chain.from_iterable(model_entries.values()):
            require_paths(f"{stage['path']}/metadata", f"{stage['path']}/data")
        if manifest["has_levels"]:
            require_paths("levels")
        return cls(
            manifest["label"],
            Featurizer.load(spark, folder),
            dict(
                zip(
                    model_entries,
                    map_concurrently(spark, load_stages, model_entries.values()),
                )
            ),
            manifest["weights"],
            FitSummary(**manifest["summary"]),
            manifest["group_means"],
            manifest["calibration"] and Calibration(**manifest["calibration"]),
        )
