"""End-to-end risk pipeline, from raw payments to a trained model and customer scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledgerlens.ml.models import RiskModel
from ledgerlens.ml.scoring import DECISION_COLUMNS, with_decision
from ledgerlens.ml.tuning import FULL_GRID, Candidate
from ledgerlens.plans.features import label_customers, profile_payments
from ledgerlens.plans.training import read_modelling_table, train_and_select
from ledgerlens.schema import CUSTOMER, RISK_THRESHOLD, TARGET
from ledgerlens.sources.outputs import VersionedOutput, PipelineRun, Version

RFM_COLUMNS = ("recency", "frequency", "monetary_value", "rfm_cluster")


def run_risk_jobs(
    payments: DataFrame,
    output: str,
    run_name: str,
    candidates: Sequence[Candidate] = FULL_GRID,
    threshold: float = RISK_THRESHOLD,
) -> Version:
    """Publish ``features``, ``labels``, ``models`` and ``scores`` under ``output``, and return the scores version.

    Rerunning with the same ``run_name`` resumes from the first incomplete stage.
    """
    run = PipelineRun(payments.sparkSession, output, run_name)
    features = run.stage(
        "features", lambda folder: profile_payments(payments, folder, run_name)
    )
    return run_from_profiles(
        features.read_table("customer_features"),
        output,
        run_name,
        candidates,
        threshold,
    )


def run_from_profiles(
    profiles: DataFrame,
    output: str,
    run_name: str,
    candidates: Sequence[Candidate] = FULL_GRID,
    threshold: float = RISK_THRESHOLD,
) -> Version:
    """Run the stages after ``features`` on stored profiles (e.g. from a feature file) without reading payments."""
    spark = profiles.sparkSession
    run = PipelineRun(spark, output, run_name)
    labels = run.stage(
        "labels", lambda folder: label_customers(profiles, folder, run_name)
    )

    def train_models(folder: str) -> Version:
        modelling_table = read_modelling_table(spark, labels.path("modelling_table"))
        return train_and_select(
            modelling_table, folder, run_name, candidates, threshold=threshold
        )

    training = run.stage("models", train_models)
    return run.stage(
        "scores",
        lambda folder: _score_modelling_table(labels, training, folder, run_name),
    )


def _score_modelling_table(
    labels: Version, training: Version, output: str, run_name: str
) -> Version:
    model = RiskModel.load(training)
    profiles = labels.read_csv("modelling_table").withColumnRenamed(
        TARGET, "proxy_label"
    )
    scores = (
        with_decision(profiles, model)
        .join(training.read_table("split"), CUSTOMER)
        .select(
            CUSTOMER,
            "transaction_count",
            *RFM_COLUMNS,
            "proxy_label",
            "split_name",
            *DECISION_COLUMNS
        )
        .withColumn("model_family", lit(model.family))
    )
    with VersionedOutput(labels.spark, output).publish(run_name) as version:
        version.write_table("scores", scores)
    return version
