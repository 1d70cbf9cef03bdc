"""Fitted risk models: scoring, saving, publishing and loading."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from ledgerlens.ml.logistic import LinearScorer, Logistic
from ledgerlens.ml.preprocessing import SCOPE, EvidenceModel, MedianScalerModel
from ledgerlens.schema import (
    CATEGORICAL_PREDICTORS,
    EXCLUDED_COLUMNS,
    NUMERIC_PREDICTORS,
    PREDICTOR_TYPES,
    PREDICTORS,
    RISK_THRESHOLD,
    TARGET,
    require_columns,
)
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.outputs import VersionedOutput, Version
from ledgerlens.sources.tables import read_parquet

CHAMPION = "champion"
MODEL_NAME = "customer-risk"
MAX_LINEAR_MODELS = 100

Stage = TypeVar("Stage", bound=Transformer)


class UnusableModelError(ValueError):
    """Raised when a saved model is missing or invalid."""


@dataclass(frozen=True)
class RiskModel:
    """A transformer that computes ``probability`` from raw predictors, paired with its manifest."""

    stages: Transformer
    manifest: dict

    @classmethod
    def describe(
        cls,
        stages: Transformer,
        family: str,
        parameters: dict | None = None,
        threshold: float = RISK_THRESHOLD,
    ) -> "RiskModel":
        manifest = {
            "model_name": MODEL_NAME,
            "model_family": family,
            "parameters": parameters or {},
            "target": TARGET,
            "numeric_predictors": list(NUMERIC_PREDICTORS),
            "categorical_predictors": list(CATEGORICAL_PREDICTORS),
            "excluded_columns": list(EXCLUDED_COLUMNS),
            "input_schema": dict(PREDICTOR_TYPES),
            "output_schema": {"probability": "double"},
        }
        return cls(stages, manifest).with_threshold(threshold)

    @classmethod
    def load(cls, version: Version) -> "RiskModel":
        return cls(
            PipelineModel.load(version.path("model")),
            version.read_json("manifest.json"),
        )

    def with_threshold(self, threshold: float) -> "RiskModel":
        """Return a copy that classifies probabilities at or above ``threshold`` as high risk."""
        return RiskModel(
            self.stages, {**self.manifest, "threshold": validate_threshold(threshold)}
        )

    def save(self, version: Version) -> None:
        """Save the preprocessing stages, classifier and manifest. Publishing the version promotes it to champion."""
        self.stages.save(version.path("model"))
        version.write_json(
            "manifest.json", {**self.manifest, "model_version": version.number}
        )

    @property
    def name(self) -> str:
        return self.manifest["model_name"]

    @property
    def family(self) -> str:
        return self.manifest["model_family"]

    @property
    def threshold(self) -> float:
        return self.manifest["threshold"]

    def stage(self, stage_type: type[Stage]) -> Stage:
        """Return the first pipeline stage of the given type."""
        for stage in getattr(self.stages, "stages", [self.stages]):
            if isinstance(stage, stage_type):
                return stage
        raise ValueError(
            f"This {self.family} model has no {stage_type.__name__} stage."
        )

    def score(self, profiles: DataFrame, output_col: str = "probability") -> DataFrame:
        """Add the positive-class probability. Missing values are imputed and unseen categories are neutral."""
        require_columns(profiles, PREDICTORS, "profile")
        scored_df = self.stages.transform(profiles)
        is_vector = isinstance(scored_df.schema["probability"].dataType, VectorUDT)
        probability = (
            vector_to_array("probability")[1] if is_vector else col("probability")
        )
        return scored_df.withColumn(output_col, probability).selectExpr(
            *[f"`{name}`" for name in (*profiles.columns, output_col)]
        )


def validate_threshold(threshold: float) -> float:
    """Check that the decision threshold is in [0, 1] and return it as a float."""
    if not 0 <= threshold <= 1:
        raise ValueError(f"A threshold must lie from 0 to 1, not at {threshold}.")
    return float(threshold)


def load_model(spark: SparkSession, location: str, alias: str = CHAMPION) -> RiskModel:
    """Load a single model by alias from ``location``. See ``load_models``."""
    return load_models(spark, location, [alias])[alias]


def load_models(
    spark: SparkSession, location: str, aliases: Sequence[str] | None = None
) -> dict[str, RiskModel]:
    """Load models by alias (all by default) from a training output directory or a table of linear models.

    An output directory supports the aliases ``champion`` and ``previous``, as well as version numbers.
    """
    versions = VersionedOutput(spark, location).versions
    if not versions:
        return load_linear_models(read_parquet(spark, location), aliases)
    named_versions = dict(zip((CHAMPION, "previous"), reversed(versions)))
    versions_by_alias = {
        **named_versions,
        **{str(version.number): version for version in versions},
    }
    if missing := sorted(set(aliases or ()) - set(versions_by_alias)):
        raise UnusableModelError(
            f"No model has been published to {location} as: {', '.join(missing)}"
        )
    return {
        alias: RiskModel.load(versions_by_alias[alias])
        for alias in aliases or named_versions
    }


def load_linear_models(
    saved: DataFrame, aliases: Sequence[str] | None = None
) -> dict[str, RiskModel]:
    """Load linear models and their preprocessing parameters from a table with one row per ``model_alias``.

    Raises unless every requested model exists, has exactly one term per predictor, and has no nulls, duplicate
    categories or zero ``spread``.
    """
    require_columns(
        saved, ("model_alias", "intercept", "numeric_terms", "category_terms"), "model"
    )
    requested_df = (
        saved.filter(col("model_alias").isin(list(aliases))) if aliases else saved
    )
    rows = _collect_validated_terms(requested_df, aliases or ())
    models = run_in_parallel(
        saved.sparkSession, [partial(_linear_model, saved, row) for row in rows]
    )
    return {row.model_alias: model for row, model in zip(rows, models)}


def _linear_model(saved: DataFrame, row: Row) -> RiskModel:
    terms = {term.feature: term.asDict() for term in row.numbers + row.categories}
    woe_df = (
        saved.filter(col("model_alias") == row.model_alias)
        .selectExpr("inline(category_terms)")
        .selectExpr("feature", "fill_value", "inline(woes)")
        .selectExpr(
            f"0 AS {SCOPE}",
            "feature",
            "category",
            "category = fill_value AS takes_nulls",
            "woe",
        )
    )
    stages = [
        MedianScalerModel({name: [terms[name]] for name in NUMERIC_PREDICTORS}),
        EvidenceModel(woe_df),
        LinearScorer(
            [[*(terms[name]["coefficient"] for name in PREDICTORS), row.intercept]]
        ),
    ]
    return RiskModel.describe(PipelineModel(stages), Logistic.family)


def _collect_validated_terms(
    saved: DataFrame, required_aliases: Sequence[str]
) -> list[Row]:
    """Validate and collect each model's fixed-size terms, sorted by alias. Per-category values are not collected."""
    rows = saved.selectExpr(
        "model_alias",
        "intercept",
        "numeric_terms AS numbers",
        "transform(category_terms, t -> struct(t.feature AS feature, t.coefficient AS coefficient)) AS categories",
        f"{_valid_model_sql()} AS usable",
    ).take(MAX_LINEAR_MODELS + 1)
    aliases = [row.model_alias for row in rows]
    if missing := sorted(set(required_aliases) - set(aliases)):
        raise UnusableModelError(f"No model is saved as: {', '.join(missing)}")
    if not 0 < len(rows) <= MAX_LINEAR_MODELS:
        raise UnusableModelError(
            f"Between 1 and {MAX_LINEAR_MODELS} models can be loaded at a time."
        )
    if invalid := sorted(
        {
            row.model_alias
            for row in rows
            if not row.usable or aliases.count(row.model_alias) > 1
        }
    ):
        raise UnusableModelError(
            f"These saved models are incomplete or inconsistent: {', '.join(invalid)}"
        )
    return sorted(rows, key=lambda row: row.model_alias)


def _valid_model_sql() -> str:
    def all_finite(*names: str) -> str:
        return " AND ".join(f"abs({name}) < double('inf')" for name in names)

    def features_match(terms_col: str, features: Sequence[str]) -> str:
        return f"array_sort({terms_col}.feature) = array({', '.join(map(repr, sorted(features)))})"

    return f"""{all_finite("intercept")}
        AND {features_match("numeric_terms", NUMERIC_PREDICTORS)} AND {features_match("category_terms", CATEGORICAL_PREDICTORS)}
        AND forall(numeric_terms, t ->
            {all_finite("t.fill_value", "t.center", "t.spread", "t.coefficient")} AND t.spread != 0)
        AND forall(category_terms, t ->
            t.fill_value IS NOT NULL AND {all_finite("t.coefficient")}
            AND size(array_distinct(t.woes.category)) = size(t.woes)
            AND forall(t.woes, w -> w.category IS NOT NULL AND {all_finite("w.woe")}))"""
