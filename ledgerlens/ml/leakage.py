"""Target leakage audit: detect predictors that are proxies for the columns used to derive the label."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from ledgerlens.functions.columns import to_aliased_columns, create_local_dataframe
from ledgerlens.ml.preprocessing import MedianScaler
from ledgerlens.operators.joins import join_table
from ledgerlens.operators.targets import labelled_rows
from ledgerlens.schema import CUSTOMER, NUMERIC_PREDICTORS, TARGET, require_columns
from ledgerlens.sources.scratch import materialize

# Maps each source column of the proxy label to the name of its correlation output column.
LABEL_SOURCES = {
    "recency": "recency_correlation",
    "transaction_count": "frequency_correlation",
    "total_transaction_value": "monetary_correlation",
}


def audit_leakage(df: DataFrame) -> DataFrame:
    """For each numeric predictor and label source, compute ``roc_auc`` and Spearman correlation with each source.

    Uses all labelled rows. Missing values are imputed with the column median and ties get their average
    rank. A metric is null if a class is absent or a column is constant.
    """
    columns = [*LABEL_SOURCES, *NUMERIC_PREDICTORS]
    require_columns(df, [CUSTOMER, TARGET, *columns], "modelling")
    imputed_df = MedianScaler(columns).fit(labelled_rows(df)).fill(labelled_rows(df))
    long_df = imputed_df.selectExpr(
        CUSTOMER, TARGET, f"posexplode(array({', '.join(columns)})) AS (slot, value)"
    )
    ranked_df = join_table(
        long_df,
        _mean_ranks(long_df),
        ["slot", "value"],
        key_rows="tied",
        spread_by=[CUSTOMER],
    )
    source_ranks = {
        f"{name}_rank": f"max(if(slot = {slot}, rank, NULL)) OVER (PARTITION BY {CUSTOMER})"
        for slot, name in enumerate(LABEL_SOURCES)
    }
    positives = f"double(sum({TARGET}))"
    negatives = f"sum(1 - {TARGET})"
    mann_whitney_u = f"sum({TARGET} * rank) - {positives} * ({positives} + 1) / 2"
    agg_exprs = {
        "roc_auc": f"try_divide({mann_whitney_u}, {positives} * {negatives})"
    } | {
        metric: f"try_divide(covar_pop(rank, {name}_rank), sqrt(var_pop(rank) * var_pop({name}_rank)))"
        for name, metric in LABEL_SOURCES.items()
    }
    metrics_df = (
        ranked_df.select("*", *to_aliased_columns(source_ranks))
        .groupBy("slot")
        .agg(*to_aliased_columns(agg_exprs))
    )
    column_info = [
        {"slot": slot, "column_name": name, "is_predictor": name not in LABEL_SOURCES}
        for slot, name in enumerate(columns)
    ]
    column_info = create_local_dataframe(
        df.sparkSession,
        column_info,
        "slot int, column_name string, is_predictor boolean",
    )
    return column_info.join(metrics_df, "slot", "left").drop("slot")


def _mean_ranks(long_df: DataFrame) -> DataFrame:
    """Compute each distinct value's average ``rank`` per slot, range-partitioning to avoid one task per slot."""
    counts = long_df.groupBy("slot", "value").agg(count("*").alias("tied"))
    counts = materialize(
        counts.repartitionByRange("slot", "value").withColumn(
            "range", spark_partition_id()
        )
    )
    rank_offset = F.sum("tied").over(Window.partitionBy("slot").orderBy("range")) - col(
        "tied"
    )
    range_counts = counts.groupBy("slot", "range").agg(F.sum("tied").alias("tied"))
    with_offsets = counts.join(
        range_counts.select("slot", "range", rank_offset.alias("below")),
        ["slot", "range"],
    )
    max_rank = col("below") + F.sum("tied").over(
        Window.partitionBy("slot", "range").orderBy("value")
    )
    return materialize(
        with_offsets.select(
            "slot", "value", "tied", (max_rank - (col("tied") - 1) / 2).alias("rank")
        )
    )
