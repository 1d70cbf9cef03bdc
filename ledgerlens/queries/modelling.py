"""Queries for feature preprocessing and risk model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from ledgerlens.ml import preprocessing, tuning
from ledgerlens.ml.forest import Forest
from ledgerlens.ml.leakage import audit_leakage
from ledgerlens.ml.logistic import Logistic
from ledgerlens.ml.models import load_model
from ledgerlens.operators import sampling, targets
from ledgerlens.operators.targets import labelled_rows
from ledgerlens.plans import training
from ledgerlens.schema import (
    CATEGORICAL_PREDICTORS,
    CUSTOMER,
    NUMERIC_PREDICTORS,
    PREDICTORS,
    TARGET,
)
from ledgerlens.sources.outputs import VersionedOutput
from ledgerlens.sources.scratch import create_scratch_dir
from ledgerlens.sources.tables import read_table

_WOE_COLUMNS = [f"woe_{name}" for name in CATEGORICAL_PREDICTORS]
_MODEL_INPUT_EXPRS = [
    *(f"scaled_{name} AS {name}" for name in NUMERIC_PREDICTORS),
    *_WOE_COLUMNS,
]


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 23 leakage-safe predictors and the target for labelled customers."""
    return targets.model_frame(read_table(spark, data_dir, "past_profiles"))


def binary_target_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the target contains both binary classes and no nulls or other values."""
    return targets.check_target(read_table(spark, data_dir, "past_profiles"))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sample weights that balance the two classes."""
    labelled_df = labelled_rows(read_table(spark, data_dir, "past_profiles"))
    return labelled_df.select(
        CUSTOMER, TARGET, targets.class_weight(targets.count_classes(labelled_df))
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric predictors with medians computed from labelled customers."""
    profiles_df = read_table(spark, data_dir, "past_profiles")
    return (
        preprocessing.MedianScaler()
        .fit(labelled_rows(profiles_df))
        .fill(profiles_df)
        .select(CUSTOMER, *NUMERIC_PREDICTORS)
    )


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the medians used to impute numeric predictors in a single pass."""
    return preprocessing.approximate_medians(
        labelled_rows(read_table(spark, data_dir, "past_profiles"))
    )


def standardize_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric predictor's imputation value, mean and scale from labelled customers."""
    return (
        preprocessing.MedianScaler()
        .fit(labelled_rows(read_table(spark, data_dir, "past_profiles")))
        .summary(spark)
    )


def impute_most_frequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute categorical predictors with the most frequent values among labelled customers."""
    profiles_df = read_table(spark, data_dir, "past_profiles")
    return preprocessing.fill_most_frequent(
        profiles_df, labelled_rows(profiles_df)
    ).select(CUSTOMER, *CATEGORICAL_PREDICTORS)


def woe_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's weight of evidence (WoE) from labelled customers."""
    woe_df = preprocessing.EvidenceEncoder().evidence(
        labelled_rows(read_table(spark, data_dir, "past_profiles"))
    )
    return woe_df.select("feature", "category", "event_rows", "non_event_rows", "woe")


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical predictor's information value for feature selection."""
    woe_df = preprocessing.EvidenceEncoder().evidence(
        labelled_rows(read_table(spark, data_dir, "past_profiles"))
    )
    return preprocessing.information_value(woe_df)


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply WoE encoding to every customer's categorical predictors."""
    profiles_df = read_table(spark, data_dir, "past_profiles")
    return (
        preprocessing.EvidenceEncoder()
        .fit(labelled_rows(profiles_df))
        .transform(profiles_df)
        .select(CUSTOMER, *_WOE_COLUMNS)
    )


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on labelled customers and return the 23 model inputs for every customer."""
    profiles_df = read_table(spark, data_dir, "past_profiles")
    return (
        preprocessing.fit_preprocessor(labelled_rows(profiles_df))
        .transform(profiles_df)
        .selectExpr(CUSTOMER, *_MODEL_INPUT_EXPRS)
    )


def preprocess_chosen_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the risk model's preprocessing to a custom feature set: activity, spend, pricing strategy and channel."""
    profiles_df = read_table(spark, data_dir, "past_profiles")
    numeric_cols = ["transaction_count", "total_transaction_value", "debit_ratio"]
    categorical_cols = ["dominant_pricing_strategy", "dominant_channel"]
    preprocessor = preprocessing.fit_preprocessor(
        labelled_rows(profiles_df), numeric=numeric_cols, categorical=categorical_cols
    )
    output_exprs = [
        *(f"scaled_{name} AS {name}" for name in numeric_cols),
        *(f"woe_{name}" for name in categorical_cols),
    ]
    return preprocessor.transform(profiles_df).selectExpr(CUSTOMER, *output_exprs)


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit numeric columns for target leakage using univariate AUC and correlation with the excluded columns."""
    return audit_leakage(read_table(spark, data_dir, "past_profiles"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled customers to a stratified 80/20 train/test split."""
    return sampling.with_split(
        read_table(spark, data_dir, "past_profiles").select(CUSTOMER, TARGET)
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers in the training set to five stratified folds."""
    return sampling.with_folds(
        read_table(spark, data_dir, "past_profiles").select(CUSTOMER, TARGET)
    )


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the labelled, training and test customer counts, feature count and target rate."""
    return sampling.split_summary(
        sampling.with_split(model_frame(spark, data_dir))
    ).selectExpr(
        "training_rows + testing_rows AS customers",
        "*",
        f"{len(PREDICTORS)} AS feature_count",
    )


def out_of_fold_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled customer's out-of-fold model inputs, with preprocessing fitted without that customer."""
    folds_df = sampling.with_folds(model_frame(spark, data_dir))
    return tuning.with_out_of_fold_inputs(folds_df).selectExpr(
        CUSTOMER, TARGET, "split_name", "fold", *_MODEL_INPUT_EXPRS
    )


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with unweighted and class-weighted logistic regression models."""
    profiles_df = read_table(spark, data_dir, "past_profiles")
    unweighted_model, balanced_model = tuning.fit_models(
        labelled_rows(profiles_df), [Logistic(), Logistic(balanced=True)]
    )
    scored_df = unweighted_model.score(
        balanced_model.score(profiles_df, "balanced_probability")
    )
    return scored_df.select(CUSTOMER, TARGET, "probability", "balanced_probability")


def forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a random forest on the training set and score every labelled customer."""
    split_df = sampling.with_split(read_table(spark, data_dir, "past_profiles"))
    (forest,) = tuning.fit_models(split_df.filter("split_name = 'train'"), [Forest()])
    return forest.score(split_df).select(CUSTOMER, TARGET, "split_name", "probability")


def logistic_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank logistic regression candidates by cross-validated AUC, including training AUC to reveal overfitting."""
    profiles_df = read_table(spark, data_dir, "past_profiles")
    version = training.tune(
        profiles_df, create_scratch_dir(spark, "tuning"), tuning.LOGISTIC_GRID
    )
    return (
        version.read_csv("candidates")
        .withColumn(
            "candidate", from_json("candidate", "C double, class_weight string")
        )
        .select(
            col("candidate.C").alias("c_value"),
            "candidate.class_weight",
            lit(version.read_json("split.json")["training_rows"])
            .cast("bigint")
            .alias("training_rows"),
            "mean_validation_auc",
            "std_validation_auc",
            "mean_training_auc",
            "candidate_rank",
        )
    )


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer with both a fitted model and its saved and reloaded copy."""
    profiles_df = read_table(spark, data_dir, "past_profiles")
    model_dir = create_scratch_dir(spark, "models")
    (fitted_model,) = tuning.fit_models(labelled_rows(profiles_df), [Logistic()])
    with VersionedOutput(spark, model_dir).publish() as version:
        fitted_model.save(version)
    loaded_model = load_model(spark, model_dir)
    manifest = loaded_model.manifest
    return loaded_model.score(
        fitted_model.score(profiles_df, "fitted_probability"), "loaded_probability"
    ).select(
        CUSTOMER,
        "fitted_probability",
        "loaded_probability",
        lit(manifest["target"]).alias("target_name"),
        lit(manifest["threshold"]).alias("threshold"),
        lit(
            len(manifest["numeric_predictors"] + manifest["categorical_predictors"])
        ).alias("feature_count"),
    )


def train_and_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return its ranking of the two model families, each tuned over its full grid."""
    profiles_df = read_table(spark, data_dir, "past_profiles")
    return training.train_and_select(
        profiles_df, create_scratch_dir(spark, "models")
    ).read_csv("comparison")
