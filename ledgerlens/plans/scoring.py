"""Jobs that score requests and customers with a loaded model."""

from collections.abc import Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame

from ledgerlens.functions.columns import create_local_dataframe
from ledgerlens.ml.models import RiskModel, UnusableModelError, load_model
from ledgerlens.ml.scoring import (
    DECISION_COLUMNS,
    answer_requests,
    to_log_records,
    evaluate_models,
    with_decision,
)
from ledgerlens.operators.requests import encode_requests
from ledgerlens.schema import CUSTOMER, TARGET, to_ddl
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.outputs import VersionedOutput, Version


def score_requests(requests: DataFrame, model: RiskModel, output: str) -> Version:
    """Validate and score all requests in a single pass without a shuffle.

    Publishes ``answers`` (Parquet), partitioned by status: responses under ``status=answered``, and rejected
    requests with their bodies and validation errors under ``status=rejected``.
    """
    with VersionedOutput(requests.sparkSession, output).publish() as version:
        version.write_table(
            "answers",
            to_log_records(answer_requests(requests, model)),
            partition_by=["status"],
        )
    return version


def score_customers(profiles: DataFrame, model: RiskModel, output: str) -> Version:
    """Score every profile without applying request validation. Publishes ``scores`` (Parquet)."""
    with VersionedOutput(profiles.sparkSession, output).publish() as version:
        version.write_table(
            "scores", with_decision(profiles, model).select(CUSTOMER, *DECISION_COLUMNS)
        )
    return version


def export_requests(profiles: DataFrame, output: str) -> Version:
    """Write every profile as a scoring request.

    Publishes ``requests`` (JSON lines) and an ``index`` (Parquet) indicating which would pass validation.
    """
    with VersionedOutput(profiles.sparkSession, output).publish() as version:
        index = version.write_table("index", encode_requests(profiles))
        index.select("request_body").write.text(version.path("requests"))
    return version


def apply_thresholds(
    models: Mapping[str, RiskModel],
    thresholds: Mapping[str, float],
    modelling_table: DataFrame,
    requests: DataFrame,
    output: str,
) -> Version:
    """Save a copy of each model with its threshold, then evaluate and score using only the reloaded copies.

    Models not listed in ``thresholds`` keep their current threshold. Each alias gets a folder under ``output``
    containing its ``model``, its ``customers`` scores for ``modelling_table`` and its responses to ``requests``.
    Publishes a ``comparison`` of the models (CSV).
    """
    spark = modelling_table.sparkSession
    if unknown_aliases := sorted(thresholds.keys() - models.keys()):
        raise UnusableModelError(f"No model is saved as: {', '.join(unknown_aliases)}")
    configured_models = {
        alias: model.with_threshold(thresholds.get(alias, model.threshold))
        for alias, model in models.items()
    }
    count_columns = ("high_risk_customers", "accepted_requests", "high_risk_requests")

    def deploy_and_score(alias: str) -> tuple[RiskModel, dict]:
        folder = f"{output}/alias-{quote(alias, safe='')}"
        with VersionedOutput(spark, f"{folder}/model").publish() as version:
            configured_models[alias].save(version)
        model = load_model(spark, f"{folder}/model")
        scores = score_customers(
            modelling_table, model, f"{folder}/customers"
        ).read_table("scores")
        responses = score_requests(requests, model, f"{folder}/requests").read_table(
            "answers"
        )
        high_risk_count_expr = f"count_if({TARGET} = 1)"
        counts = (
            *scores.selectExpr(high_risk_count_expr).first(),
            *responses.selectExpr("count_if(accepted)", high_risk_count_expr).first(),
        )
        return model, {
            "model_alias": alias,
            "threshold": model.threshold,
            **dict(zip(count_columns, counts)),
        }

    reloaded_models, records = zip(
        *run_in_parallel(
            spark, [partial(deploy_and_score, alias) for alias in configured_models]
        )
    )
    counts_df = create_local_dataframe(
        spark,
        records,
        f"model_alias string, threshold double, {to_ddl(dict.fromkeys(count_columns, 'bigint'))}",
    )
    metrics = evaluate_models(
        modelling_table, dict(zip(configured_models, reloaded_models))
    )
    comparison = metrics.join(counts_df, "model_alias").select(
        "model_alias", "threshold", *metrics.columns[1:], *count_columns
    )
    with VersionedOutput(spark, output).publish() as version:
        version.write_csv("comparison", comparison)
    return version
