"""Automatic feature engineering that converts raw columns of known kinds to Spark ML vectors.

All state is learned from the training set. Apart from the target encoding table, it is plain data
of bounded size. A featurizer can be saved and applied to a stream.

Besides the vectors, every row gets a base prediction (the *anchor*): a linear estimate of the label
from the row's most predictive non-null numeric feature. Models learn only the residual. Trees,
which bin their inputs, would otherwise waste depth approximating that line with a step function.

Outliers are never dropped. An indicator marks whether a value is below or above the typical range,
and the base prediction extrapolates as far as doing so improved the fit on the training set.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property

from pyspark.ml import Transformer
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    signum,
    when,
)

from tablewright.ml import inputs
from tablewright.ml.anchors import AnchorLine, fit_anchors
from tablewright.ml.inputs import (
    LEVEL_KINDS,
    TOKEN_BUCKETS,
    NumericFeature,
    cast_by_kind,
    steady,
)
from tablewright.ml.levels import TargetEncodedColumn, TargetEncoder
from tablewright.operators.columns import column, with_column_no_pushdown
from tablewright.runtime import run_concurrently
from tablewright.sources import folders

BASE_PREDICTION_COL = "_anchor"
TREE_FEATURES_COL = "_tree_features"
LINEAR_FEATURES_COL = "_linear_features"


@dataclass(frozen=True)
class Featurizer:
    """A fitted feature transformer."""

    kinds: dict[str, str]
    label_mean: float
    levels: TargetEncoder
    numbers: list[NumericFeature]
    anchors: list[AnchorLine] = field(default_factory=list)

    @classmethod
    def fit(
        cls, df: DataFrame, label: str, id_col: str, kinds: Mapping[str, str]
    ) -> Featurizer:
        """Fit on a non-empty DataFrame. It is scanned several times, so it should be cached."""
        typed_df = cast_by_kind(df, kinds)
        categorical_cols = [name for name, kind in kinds.items() if kind in LEVEL_KINDS]
        mean, encoder, features = run_concurrently(
            df.sparkSession,
            lambda: steady(df.agg(avg(column(label))).first()[0]),
            lambda: TargetEncoder.fit(typed_df, label, categorical_cols, id_col),
            lambda: inputs.fit_numeric_features(typed_df, kinds),
        )
        for name, stats in encoder.columns.items():
            if stats.low < stats.high:
                margin = stats.high - stats.low
                bounds = stats.low - margin, stats.high + margin
                features.append(NumericFeature(name, "level", False, *bounds, mean))
        featurizer = cls(dict(kinds), mean, encoder, features)
        scaled = featurizer._with_numbers(typed_df, id_col)
        return replace(
            featurizer, anchors=fit_anchors(scaled, len(features), column(label), mean)
        )

    def transform(self, df: DataFrame, fitted_id: str | None = None) -> DataFrame:
        """Cast the feature columns and add the base prediction and both feature vectors.

        For training rows, pass their ID column as ``fitted_id`` to prevent target leakage: each
        row's own label is then excluded from its target encoding.
        """
        base_pred, dense, vectors = self._vector_columns
        featurized = self._with_numbers(cast_by_kind(df, self.kinds), fitted_id)
        # Separate projections keep each generated method small enough for the JVM to compile.
        featurized = with_column_no_pushdown(featurized, BASE_PREDICTION_COL, base_pred)
        featurized = with_column_no_pushdown(featurized, "_dense", dense).withColumns(
            vectors
        )
        for stage in self._token_stages:
            featurized = stage.transform(featurized)
        return featurized

    def prepared(self, df: DataFrame, label: str) -> DataFrame:
        """Apply ``transform`` and select only the label and the model input columns."""
        means = map(self.levels.mean, self.levels.columns)
        input_cols = [
            BASE_PREDICTION_COL,
            TREE_FEATURES_COL,
            LINEAR_FEATURES_COL,
            *means,
        ]
        return self.transform(df).select(column(label), *input_cols)

    def group_mean(self, name: str) -> Column:
        """Return the category's mean label, or the global mean if unseen. Use after ``transform``."""
        global_mean = lit(self.label_mean)
        if name not in self.levels.columns:
            return global_mean
        return coalesce(self.levels.mean(name), global_mean)

    def treatments(self) -> dict[str, list[str]]:
        """List the features derived from each column. Dropped columns map to an empty list."""
        derived = {name: [] for name in self.kinds}
        for feature in self.numbers:
            derived[feature.source].append(
                f"log10 {feature.part}" if feature.log else feature.part
            )
        for line in self.anchors:
            derived[self.numbers[line.place].source].append("anchor")
        for name, kind in self.kinds.items():
            if kind in TOKEN_BUCKETS:
                derived[name].append("hashed indicators")
        return derived

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``features.json`` and, if there are categories, the table ``levels``."""
        if self.levels.columns:
            self.levels.table.write.parquet(f"{folder}/levels")
        state = {
            "kinds": self.kinds,
            "label_mean": self.label_mean,
            "levels": {
                name: asdict(stats) for name, stats in self.levels.columns.items()
            },
            "numbers": list(map(asdict, self.numbers)),
            "anchors": list(map(asdict, self.anchors)),
        }
        folders.write_json(spark, f"{folder}/features.json", state)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Featurizer:
        state = folders.read_json(spark, f"{folder}/features.json")
        columns = {
            name: TargetEncodedColumn(**stats)
            for name, stats in state["levels"].items()
        }
        return cls(
            state["kinds"],
            state["label_mean"],
            TargetEncoder(
                columns, spark.read.parquet(f"{folder}/levels") if columns else None
            ),
            [NumericFeature(**feature) for feature in state["numbers"]],
            [AnchorLine(**line) for line in state["anchors"]],
        )

    def _with_numbers(self, typed_df: DataFrame, fitted_id: str | None) -> DataFrame:
        scaled_cols, excess_cols = self._number_columns
        encoded_df = inputs.with_numeric_codes(
            self.levels.attach(typed_df, fitted_id), self.numbers
        )
        return encoded_df.withColumns(scaled_cols).withColumns(excess_cols)

    @cached_property
    def _number_columns(self) -> tuple[dict[str, Column], dict[str, Column]]:
        def get_raw_value(feature: NumericFeature) -> Column:
            if feature.part != "level":
                return feature.raw()
            count = self.levels.rows(feature.source)
            mean = self.levels.mean(feature.source)
            weight = count / (count + self.levels.columns[feature.source].prior_rows)
            return (
                coalesce((mean - self.label_mean) * weight, lit(0.0)) + self.label_mean
            )

        indexed = list(enumerate(self.numbers))
        return (
            {
                f"_number_{i}": feature.scaled(get_raw_value(feature))
                for i, feature in indexed
            },
            {
                f"_excess_{i}": feature.excess(col(f"_number_{i}"))
                for i, feature in indexed
            },
        )

    @cached_property
    def _vector_columns(self) -> tuple[Column, Column, dict[str, Column]]:
        """The base prediction, dense array and vector expressions, built from scaled features."""
        base_pred = col(BASE_PREDICTION_COL)
        zero = lit(0.0)
        dense = [base_pred - self.label_mean]
        for i, feature in enumerate(self.numbers):
            value = col(f"_number_{i}")
            excess = col(f"_excess_{i}")
            dense.append(
                coalesce(feature.softened(value, excess) - feature.median, zero)
            )
            # All parts of a date are null together, so they share one missing-value indicator.
            if feature.part in ("value", "epoch_day"):
                dense += isnull(value).cast("double"), coalesce(signum(excess), zero)

        # Trees cannot subtract features, so add the other anchors' offsets from the base prediction.
        offsets = array(
            *(line.blend(base_pred) - base_pred for line in self.anchors[1:])
        )
        vectors = {TREE_FEATURES_COL: array_to_vector(concat("_dense", offsets))}
        # Interaction terms give linear models separate weights for rows without the primary anchor.
        is_fallback = self.anchors[0].trust() < 0.5 if self.anchors else lit(False)
        interactions = when(is_fallback, col("_dense")).otherwise(
            array_repeat(zero, len(dense))
        )
        metadata = {"ml_attr": {"num_attrs": 2 * len(dense)}}
        linear_vector = array_to_vector(concat("_dense", interactions)).alias(
            "_doubled", metadata=metadata
        )
        vectors["_doubled" if self._token_kinds else LINEAR_FEATURES_COL] = (
            linear_vector
        )
        for kind in self._token_kinds:
            vectors[f"_{kind}_tokens"] = inputs.tokenize_columns(self.kinds, kind)
        return self._guess(self.anchors), array(*dense), vectors

    @property
    def _token_kinds(self) -> list[str]:
        return [kind for kind in TOKEN_BUCKETS if kind in self.kinds.values()]

    @cached_property
    def _token_stages(self) -> list[Transformer]:
        """Stages that append sparse hashed-token indicators to the linear feature vector."""
        hashers = [
            HashingTF(
                numFeatures=TOKEN_BUCKETS[kind],
                binary=True,
                inputCol=f"_{kind}_tokens",
                outputCol=f"_{kind}_held",
            )
            for kind in self._token_kinds
        ]
        input_cols = ["_doubled", *(hasher.getOutputCol() for hasher in hashers)]
        return hashers and [
            *hashers,
            VectorAssembler(inputCols=input_cols, outputCol=LINEAR_FEATURES_COL),
        ]

    def _guess(self, lines: list[AnchorLine]) -> Column:
        return lines[0].blend(self._guess(lines[1:])) if lines else lit(self.label_mean)
