"""Risk scoring for requests and customers, and evaluation and monitoring reports for saved models."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    lag,
    last_day,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from ledgerlens.functions.columns import (
    to_aliased_columns,
    create_local_dataframe,
    with_column_evaluated_once,
)
from ledgerlens.functions.times import utc_date
from ledgerlens.ml.logistic import LinearScorer
from ledgerlens.ml.models import CHAMPION, RiskModel, UnusableModelError
from ledgerlens.ml.preprocessing import (
    NULL_CATEGORY,
    EvidenceModel,
    unpivot_categorical,
)
from ledgerlens.operators.medians import exact_median
from ledgerlens.operators.metrics import (
    CONFUSION,
    METRICS,
    classification_metrics,
    decision_metrics,
)
from ledgerlens.operators.profiles import monthly_profiles
from ledgerlens.operators.requests import accepted_requests, decode_requests
from ledgerlens.operators.rfm import forward_fill_snapshots
from ledgerlens.operators.targets import labelled_rows
from ledgerlens.schema import (
    CATEGORICAL_PREDICTORS,
    CUSTOMER,
    NUMERIC_PREDICTORS,
    PREDICTORS,
    TARGET,
)
from ledgerlens.sources.scratch import materialize

DECISION_COLUMNS = ("risk_probability", TARGET, "risk_label")
RESPONSE_COLUMNS = (CUSTOMER, *DECISION_COLUMNS, "threshold", "model_name")
# Thresholds for flagging outliers and clipping values, in standard deviations from the training mean.
OUTLIER_STDDEVS = 3
CLIP_STDDEVS = 100


def with_decision(profiles: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``probability`` and ``DECISION_COLUMNS``. The predicted class uses the unrounded probability."""
    is_high_risk = col("probability") >= model.threshold
    return model.score(profiles).withColumns(
        {
            "risk_probability": F.round("probability", 6),
            TARGET: is_high_risk.cast("int"),
            "risk_label": when(is_high_risk, "high_risk").otherwise("lower_risk"),
        }
    )


def answer_requests(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Add ``accepted`` and ``violations``, plus ``probability`` and ``RESPONSE_COLUMNS`` (null if rejected)."""
    scored = with_decision(decode_requests(requests), model).withColumns(
        {"threshold": lit(model.threshold), "model_name": lit(model.name)}
    )
    response_exprs = {
        name: f"if(accepted, {name}, NULL)"
        for name in ("probability", *RESPONSE_COLUMNS)
    }
    return scored.select(
        *requests.columns, "accepted", "violations", *to_aliased_columns(response_exprs)
    )


def to_log_records(responses: DataFrame) -> DataFrame:
    """Convert responses to log records with a ``status`` partition column, keeping the body only if rejected."""
    return responses.drop("probability").withColumns(
        {
            "request_body": expr("if(accepted, NULL, request_body)"),
            "status": expr("if(accepted, 'answered', 'rejected')"),
        }
    )


def risk_by_segment(profiles: DataFrame, model: RiskModel) -> DataFrame:
    """Aggregate high-risk customer counts and spend by dominant product category and channel."""
    aggs = {
        "customers": "count(*)",
        "high_risk_customers": f"sum({TARGET})",
        "high_risk_share": f"avg({TARGET})",
        "mean_probability": "avg(probability)",
        "total_value": "sum(total_transaction_value)",
        "high_risk_value": f"sum(if({TARGET} = 1, total_transaction_value, 0D))",
    }
    return (
        with_decision(profiles, model)
        .groupBy("dominant_product_category", "dominant_channel")
        .agg(*to_aliased_columns(aggs))
    )


def explain_risk(profiles: DataFrame, model: RiskModel, top: int = 3) -> DataFrame:
    """Return the ``top`` predictors that add most to the log odds of each high-risk decision of a linear model."""
    contributions = zip(PREDICTORS, model.stage(LinearScorer).contributions())
    terms_sql = ", ".join(
        f"struct(-({log_odds}) AS negated, '{name}' AS feature)"
        for name, log_odds in contributions
    )
    top_terms_sql = f"slice(sort_array(filter(array({terms_sql}), term -> term.negated < 0)), 1, {top})"
    reasons = when(col("probability") >= model.threshold, expr(top_terms_sql))
    return (
        model.stages.transform(profiles)
        .select(CUSTOMER, posexplode(reasons).alias("place", "term"))
        .selectExpr(
            CUSTOMER,
            "place + 1 AS reason_rank",
            "term.feature",
            "-term.negated AS added_log_odds",
        )
    )


def score_history(payments: DataFrame, model: RiskModel) -> DataFrame:
    """Return each customer's month-end scores, along with their predicted class from the previous month."""
    scores = with_decision(monthly_profiles(payments), model)
    value_columns = ("transaction_count", "risk_probability", TARGET)
    previous_class = lag(TARGET).over(
        Window.partitionBy(CUSTOMER).orderBy("snapshot_date")
    )
    return forward_fill_snapshots(
        scores.select(CUSTOMER, "month", *value_columns)
    ).select(
        CUSTOMER,
        "snapshot_date",
        *value_columns,
        previous_class.alias("previous_high_risk"),
    )


def backtest(payments: DataFrame, model: RiskModel) -> DataFrame:
    """Evaluate how well the scores at each month-end predict which customers make no payment the next month.

    A snapshot is included only if the payment data extends to the last day of the following month.
    """
    scores = with_decision(monthly_profiles(payments), model)
    monthly_scores = materialize(
        scores.select(CUSTOMER, "month", "risk_probability", TARGET, "last_transaction")
    )
    next_payment_month = lead("month").over(
        Window.partitionBy(CUSTOMER).orderBy("month")
    )
    outcomes = materialize(
        forward_fill_snapshots(
            monthly_scores.withColumn("next_paid", next_payment_month)
        )
        .filter(
            last_day("snapshot_date")
            <= monthly_scores.agg(utc_date(F.max("last_transaction"))).scalar()
        )
        .selectExpr(
            "snapshot_date",
            "risk_probability AS probability",
            f"{TARGET} AS predicted",
            f"int(NOT next_paid <=> snapshot_date) AS {TARGET}",
        )
    )
    # The predicted class uses the unrounded probability, so use the rounded one for ranking but not thresholding.
    class_metrics = decision_metrics(outcomes, ["snapshot_date"], "predicted = 1")
    ranking_metrics = classification_metrics(outcomes, ["snapshot_date"]).select(
        "snapshot_date", "roc_auc"
    )
    return class_metrics.join(ranking_metrics, "snapshot_date").selectExpr(
        "snapshot_date",
        "positives + negatives AS customers",
        "positives AS lapsed_customers",
        *CONFUSION,
        *METRICS,
    )


def evaluate_models(df: DataFrame, models: Mapping[str, RiskModel]) -> DataFrame:
    """Compute confusion counts and metrics on the labelled rows for each model, using its own threshold."""
    scored = materialize(
        _with_scores(labelled_rows(df), models).selectExpr(TARGET, "inline(scores)")
    )
    metrics = classification_metrics(scored, ["model_alias", "threshold"], "threshold")
    metrics = metrics.select("model_alias", *CONFUSION, *METRICS)
    return _fill_missing_aliases(metrics, models).fillna(
        0, [*CONFUSION, "precision", "recall", "f1_score"]
    )


def evaluate_segments(df: DataFrame, model: RiskModel) -> DataFrame:
    """Compute a model's metrics for each value of each categorical predictor."""
    scored = materialize(
        model.score(labelled_rows(df)).select(
            *CATEGORICAL_PREDICTORS, TARGET, "probability"
        )
    )
    unpivoted = unpivot_categorical(scored, keep=[TARGET, "probability"]).fillna(
        {"category": NULL_CATEGORY}
    )
    return classification_metrics(
        unpivoted, ["feature", "category"], model.threshold
    ).selectExpr(
        "feature",
        "category",
        "positives + negatives AS customers",
        "positives",
        "mean_probability",
        *METRICS,
    )


def compare_with_champion(
    requests: DataFrame, models: Mapping[str, RiskModel]
) -> DataFrame:
    """Compare each challenger model's decisions with the champion's on the valid requests."""
    if CHAMPION not in models:
        raise UnusableModelError(f"There is no {CHAMPION} to compare with.")
    scored = (
        _with_scores(accepted_requests(requests), models)
        .selectExpr(
            f"scores[{list(models).index(CHAMPION)}] AS serving", "inline(scores)"
        )
        .selectExpr(
            "*",
            "probability >= threshold AS is_high",
            "serving.probability >= serving.threshold AS was_high",
        )
        .selectExpr("*", "probability - serving.probability AS difference")
    )
    count_aggs = {
        "requests": "count(*)",
        "both_high": "count_if(was_high AND is_high)",
        "both_lower": "count_if(NOT was_high AND NOT is_high)",
        "newly_high": "count_if(NOT was_high AND is_high)",
        "newly_lower": "count_if(was_high AND NOT is_high)",
    }
    difference_aggs = {
        "mean_difference": "avg(difference)",
        "largest_difference": "max(abs(difference))",
    }
    comparison = scored.groupBy("model_alias").agg(
        *to_aliased_columns({**count_aggs, **difference_aggs})
    )
    return _fill_missing_aliases(comparison, models.keys() - {CHAMPION}).fillna(
        0, list(count_aggs)
    )


def unseen_categories(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Report categories in valid requests that were not seen in training and are therefore scored as neutral."""
    encoded = model.stage(EvidenceModel).look_up(accepted_requests(requests))
    unseen_exprs = {
        name: expr(f"if(woe_{name} IS NULL, {name}, NULL)")
        for name in CATEGORICAL_PREDICTORS
    }
    unpivoted = unpivot_categorical(
        encoded.withColumns(unseen_exprs), keep=["received_at"]
    )
    aggs = {
        "requests": "count(*)",
        "first_seen": "min(received_at)",
        "last_seen": "max(received_at)",
    }
    counts = materialize(
        unpivoted.groupBy("feature", "category").agg(*to_aliased_columns(aggs))
    )
    accepted_count = counts.agg(
        F.sum("requests") / len(CATEGORICAL_PREDICTORS)
    ).scalar()
    return counts.filter("category IS NOT NULL").select(
        "feature",
        "category",
        "requests",
        (col("requests") / accepted_count).alias("share"),
        "first_seen",
        "last_seen",
    )


def predictor_drift(requests: DataFrame, model: RiskModel) -> DataFrame:
    """Measure drift of each scaled numeric predictor in valid requests from its training mean (0) and stddev (1).

    Values are clipped to ``CLIP_STDDEVS`` so that no single request dominates a statistic. ``median_shift`` and
    ``outlier_share`` (the fraction beyond ``OUTLIER_STDDEVS``) are unaffected by the magnitude of outliers.
    """
    scaled_columns_sql = ", ".join(f"scaled_{name}" for name in NUMERIC_PREDICTORS)
    unpivoted = materialize(
        model.stages.transform(accepted_requests(requests))
        .selectExpr(f"posexplode(array({scaled_columns_sql})) AS (slot, value)")
        .withColumn(
            "value", expr(f"greatest(-{CLIP_STDDEVS}D, least({CLIP_STDDEVS}D, value))")
        )
    )
    aggs = {
        "requests": "count(*)",
        "mean_shift": "avg(value)",
        "spread_ratio": "stddev_pop(value)",
        "outlier_share": f"avg(int(abs(value) > {OUTLIER_STDDEVS}))",
    }
    median = exact_median(
        unpivoted, len(NUMERIC_PREDICTORS), unpivoted.count() // len(NUMERIC_PREDICTORS)
    )
    drift = unpivoted.groupBy("slot").agg(
        *to_aliased_columns(aggs), median.alias("median_shift")
    )
    return drift.select(
        lit(list(NUMERIC_PREDICTORS))[col("slot")].alias("feature"),
        *aggs,
        "median_shift",
    )


def _with_scores(profiles: DataFrame, models: Mapping[str, RiskModel]) -> DataFrame:
    """Add ``scores``, the array of every model's alias, probability and threshold, in a single scan."""
    scores = []
    for index, (alias, model) in enumerate(models.items()):
        profiles = model.score(profiles, f"_chance_{index}")
        probability = col(f"_chance_{index}")
        fields = {
            "model_alias": lit(alias),
            "probability": probability,
            "threshold": lit(model.threshold),
        }
        scores.append(struct(*[value.alias(name) for name, value in fields.items()]))
    return with_column_evaluated_once(profiles, "scores", array(*scores))


def _fill_missing_aliases(metrics: DataFrame, aliases: Iterable[str]) -> DataFrame:
    """Ensure every model alias has a row, even if no records were scored."""
    all_aliases = create_local_dataframe(
        metrics.sparkSession,
        [{"model_alias": alias} for alias in aliases],
        "model_alias string",
    )
    return all_aliases.join(metrics, "model_alias", "left")
