"""``pyspark.ml`` estimators that convert profiles into model inputs.

MLlib's built-in stages would produce a different model: its median is approximate, its scaler uses the
sample standard deviation, and it has no weight of evidence encoder.

Every stage can hold several fits at once. With ``scopes=n``, rows carry a ``scope`` column from 0 to
``n - 1``; each scope is fitted on and applied to its own rows. Cross-validation uses this to
fit all folds in the same passes over the data.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.param import Param, Params
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit

from ledgerlens.functions.columns import to_aliased_columns, create_local_dataframe
from ledgerlens.functions.numbers import finite_sql
from ledgerlens.operators.lookup import Lookup
from ledgerlens.operators.medians import exact_median
from ledgerlens.operators.targets import check_target
from ledgerlens.schema import (
    CATEGORICAL_PREDICTORS,
    NUMERIC_PREDICTORS,
    TARGET,
    require_columns,
)
from ledgerlens.session import run_in_parallel, repartition_if_small

SCOPE = "scope"
MODEL_INPUTS = (
    *(f"scaled_{name}" for name in NUMERIC_PREDICTORS),
    *(f"woe_{name}" for name in CATEGORICAL_PREDICTORS),
)

# Weight of evidence settings: null placeholder category, additive smoothing count and clipping limit.
NULL_CATEGORY = "__missing__"
SMOOTHING = 0.5
WOE_LIMIT = 20.0

_ROWS_PER_TASK = 4_000
_TERM_SCHEMA = "feature string, missing_rows bigint, fill_value double, center double, spread double"


def row_scope_sql(scopes: int) -> str:
    """Return SQL for a row's scope. With a single scope, the scope column is not required."""
    return SCOPE if scopes > 1 else "0"


def scope_value_sql(values: Sequence[float]) -> str:
    """Return SQL that indexes ``values`` by a row's scope."""
    literals = [f"double('{float(value)!r}')" for value in values]
    return (
        literals[0]
        if len(literals) == 1
        else f"get(array({', '.join(literals)}), {SCOPE})"
    )


def fit_preprocessor(
    df: DataFrame,
    scopes: int = 1,
    numeric: Sequence[str] = NUMERIC_PREDICTORS,
    categorical: Sequence[str] = CATEGORICAL_PREDICTORS,
) -> PipelineModel:
    """Fit the stages that add ``scaled_<numeric>`` and ``woe_<categorical>`` (``MODEL_INPUTS`` by default).

    Raises if a listed column is missing, any row is unlabelled, or either class is absent.
    """
    require_columns(df, [*numeric, *categorical, TARGET], "modelling")
    stages = [MedianScaler(numeric, scopes)] if numeric else []
    if categorical:
        stages.append(EvidenceEncoder(categorical, fill_nulls=True, scopes=scopes))
    else:
        check_target(df, strict=True)
    return PipelineModel(
        run_in_parallel(df.sparkSession, [partial(stage.fit, df) for stage in stages])
    )


class MedianScaler(Estimator):
    """Computes each column's exact median, and its mean and population standard deviation after median imputation.

    A column with no values is imputed with 0, and a constant column gets a ``spread`` of 1.
    """

    def __init__(self, columns: Sequence[str] = NUMERIC_PREDICTORS, scopes: int = 1):
        super().__init__()
        self.columns, self.scopes = tuple(columns), scopes

    def _fit(self, dataset: DataFrame) -> "MedianScalerModel":
        num_cols = len(self.columns)
        num_rows = dataset.count()
        long_df = _unpivot_numeric(
            repartition_if_small(dataset, num_rows, _ROWS_PER_TASK),
            self.columns,
            self.scopes,
        )
        median = exact_median(long_df, num_cols * self.scopes, num_rows)
        agg_exprs = {
            "present": "count(value)",
            "missing": "count_if(value IS NULL)",
            "mean": "avg(value)",
            "variance": "var_pop(value)",
            "varies": "min(value) < max(value)",
        }
        # Imputed values form a second group, all equal to the median; combine both groups' means and variances.
        stats_df = (
            long_df.groupBy("slot")
            .agg(
                coalesce(median, lit(0.0)).alias("fill_value"),
                *to_aliased_columns(agg_exprs),
            )
            .selectExpr(
                "*",
                "present / (present + missing) AS share",
                "mean - fill_value AS gap",
            )
            .selectExpr(
                "slot",
                "missing AS missing_rows",
                "fill_value",
                "if(varies, mean - (1 - share) * gap, fill_value) AS center",
                "if(varies, sqrt(share * (variance + (1 - share) * gap * gap)), 0D) AS spread",
            )
        )
        stats_by_slot = {row.slot: row for row in stats_df.collect()}

        def build_term(slot: int) -> dict:
            _, missing_rows, fill_value, center, stddev = stats_by_slot.get(
                slot, (slot, 0, 0.0, 0.0, 0.0)
            )
            return {
                "missing_rows": missing_rows,
                "fill_value": fill_value,
                "center": center,
                "spread": stddev or 1.0,
            }

        return MedianScalerModel(
            {
                name: [
                    build_term(scope * num_cols + col_idx)
                    for scope in range(self.scopes)
                ]
                for col_idx, name in enumerate(self.columns)
            }
        )


class MedianScalerModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``scaled_<column>``, computed as ``(imputed value - center) / spread``."""

    terms = Param(
        Params._dummy(),
        "terms",
        "for each column, its fill_value, center and spread per scope",
    )

    def __init__(self, terms: dict[str, list[dict]] | None = None):
        super().__init__()
        self._set(terms=terms or {})

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return the fitted statistics, one row per column and scope."""
        terms = self.getOrDefault(self.terms)
        return create_local_dataframe(
            spark,
            [{"feature": name, **term} for name in terms for term in terms[name]],
            _TERM_SCHEMA,
        )

    def fill(self, dataset: DataFrame) -> DataFrame:
        """Impute missing values in the original columns without scaling them."""
        return dataset.withColumns(
            {name: expr(self._filled(name)) for name in self.getOrDefault(self.terms)}
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scaled_exprs = [
            f"({self._filled(name)} - {self._term(name, 'center')}) / {self._term(name, 'spread')} AS `scaled_{name}`"
            for name in self.getOrDefault(self.terms)
        ]
        return dataset.selectExpr("*", *scaled_exprs)

    def _filled(self, name: str) -> str:
        return f"if(abs(double(`{name}`)) < double('inf'), double(`{name}`), {self._term(name, 'fill_value')})"

    def _term(self, name: str, statistic: str) -> str:
        return scope_value_sql(
            [term[statistic] for term in self.getOrDefault(self.terms)[name]]
        )


def approximate_medians(
    df: DataFrame, columns: Sequence[str] = NUMERIC_PREDICTORS
) -> DataFrame:
    """Estimate median fill values in a single pass, with a rank error of at most 0.01% of the row count."""
    slots_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "double(NULL)", "false"
    )
    long_df = (
        _unpivot_numeric(df, columns).withColumn("is_row", lit(True)).union(slots_df)
    )
    agg_exprs = {
        "value_rows": "count(value)",
        "missing_rows": "count_if(is_row AND value IS NULL)",
        "fill_value": "coalesce(percentile_approx(value, 0.5, 10000), 0D)",
    }
    feature = lit(list(columns))[col("slot")].alias("feature")
    return (
        long_df.groupBy("slot")
        .agg(*to_aliased_columns(agg_exprs))
        .select(feature, *agg_exprs)
    )


def _unpivot_numeric(
    df: DataFrame, columns: Sequence[str], scopes: int = 1
) -> DataFrame:
    """Unpivot ``columns`` into ``(slot, value)`` rows so that one aggregation covers all columns and scopes."""
    casts_sql = ", ".join(f"double(`{name}`)" for name in columns)
    long_df = df.selectExpr(
        f"{row_scope_sql(scopes)} AS {SCOPE}",
        f"posexplode(array({casts_sql})) AS (place, value)",
    )
    return long_df.selectExpr(
        f"{SCOPE} * {len(columns)} + place AS slot", f"{finite_sql('value')} AS value"
    )


def unpivot_categorical(
    df: DataFrame,
    columns: Sequence[str] = CATEGORICAL_PREDICTORS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into ``feature`` (column name) and ``category`` (string value), retaining ``keep``."""
    structs_sql = ", ".join(
        f"struct('{name}' AS feature, string(`{name}`) AS category)" for name in columns
    )
    return df.selectExpr(*keep, f"inline(array({structs_sql}))")


def fill_most_frequent(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str] = CATEGORICAL_PREDICTORS
) -> DataFrame:
    """Fill each column's nulls with its most frequent value in ``train_df``, if it has one."""
    counts = (
        unpivot_categorical(train_df, columns)
        .groupBy("feature", "category")
        .agg(count("*").alias("uses"))
    )
    modes = dict(
        counts.groupBy("feature")
        .agg(expr(_most_frequent_sql(train_df, columns, "uses")))
        .collect()
    )
    return df.withColumns(
        {
            name: coalesce(name, lit(modes.get(name)).cast(df.schema[name].dataType))
            for name in columns
        }
    )


def _most_frequent_sql(df: DataFrame, columns: Sequence[str], count_expr: str) -> str:
    """Return a SQL aggregate for the mode. Ties go to the smallest value, compared numerically for numeric columns."""
    numeric_conditions = [
        f"feature = '{name}'"
        for name, dtype in df.dtypes
        if name in columns and dtype != "string"
    ]
    numeric_sort_key = f"if({' OR '.join(numeric_conditions) or 'false'}, try_cast(category AS double), NULL)"
    return f"min_by(category, struct(-({count_expr}), {numeric_sort_key}, category)) FILTER (WHERE category IS NOT NULL)"


class EvidenceEncoder(Estimator):
    """Learns a smoothed weight of evidence (WoE) per category; positive values indicate lower risk.

    Nulls form a separate category, or count towards the most frequent category if ``fill_nulls`` is set.
    The label must contain both 0 and 1 and no other values.
    """

    def __init__(
        self,
        columns: Sequence[str] = CATEGORICAL_PREDICTORS,
        label: str = TARGET,
        smoothing: float = SMOOTHING,
        unknown_value: float = 0.0,
        fill_nulls: bool = False,
        scopes: int = 1,
    ):
        super().__init__()
        self.columns = tuple(columns)
        self.label = label
        self.smoothing = smoothing
        self.unknown_value = unknown_value
        self.fill_nulls = fill_nulls
        self.scopes = scopes

    def evidence(self, dataset: DataFrame) -> DataFrame:
        """Compute class counts, smoothed class shares and ``woe`` per scope, feature and category."""
        check_target(dataset, self.label, strict=True)
        scope = f"{row_scope_sql(self.scopes)} AS {SCOPE}"
        long_df = unpivot_categorical(
            dataset, self.columns, [scope, f"`{self.label}` AS label"]
        )
        if not self.fill_nulls:
            long_df = long_df.fillna({"category": NULL_CATEGORY})
        counts = long_df.groupBy(SCOPE, "feature", "category").agg(
            *to_aliased_columns(
                {"events": "count_if(label = 1)", "non_events": "count_if(label = 0)"}
            )
        )
        outcomes = ("event", "non_event")
        most_frequent = _most_frequent_sql(dataset, self.columns, "events + non_events")
        agg_exprs = {
            "categories": "count(category)",
            "null_stand_in": most_frequent if self.fill_nulls else f"'{NULL_CATEGORY}'",
            **{f"all_{outcome}s": f"sum({outcome}s)" for outcome in outcomes},
            **{
                f"null_{outcome}s": f"sum(if(category IS NULL, {outcome}s, 0))"
                for outcome in outcomes
            },
        }
        # Safe to broadcast: one row per scope and feature, regardless of category cardinality.
        totals = broadcast(
            counts.groupBy(SCOPE, "feature").agg(*to_aliased_columns(agg_exprs))
        )
        smoothing = f"double('{self.smoothing!r}')"
        woe = f"""CASE WHEN event_share = 0 THEN {WOE_LIMIT}D WHEN non_event_share = 0 THEN -{WOE_LIMIT}D
            ELSE greatest(-{WOE_LIMIT}D, least({WOE_LIMIT}D, ln(non_event_share / event_share))) END"""
        return (
            counts.join(totals, [SCOPE, "feature"])
            .filter("category IS NOT NULL")
            .selectExpr("*", "category = null_stand_in AS takes_nulls")
            .selectExpr(
                "*",
                *[
                    f"{outcome}s + if(takes_nulls, null_{outcome}s, 0) AS {outcome}_rows"
                    for outcome in outcomes
                ],
            )
            .selectExpr(
                SCOPE,
                "feature",
                "category",
                "takes_nulls",
                *[f"{outcome}_rows" for outcome in outcomes],
                *[
                    f"({outcome}_rows + {smoothing}) / (all_{outcome}s + {smoothing} * categories) AS {outcome}_share"
                    for outcome in outcomes
                ],
            )
            .selectExpr("*", f"{woe} AS woe")
        )

    def _fit(self, dataset: DataFrame) -> "EvidenceModel":
        return EvidenceModel(
            self.evidence(dataset), self.columns, self.unknown_value, self.scopes
        )


def information_value(woe_df: DataFrame) -> DataFrame:
    """Compute each feature's information value from ``EvidenceEncoder.evidence``; 0 means no class separation."""
    agg_exprs = {
        "categories": "count(*)",
        "information_value": "sum((non_event_share - event_share) * woe)",
    }
    return woe_df.groupBy("feature").agg(*to_aliased_columns(agg_exprs))


class EvidenceModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``woe_<column>`` from a ``scope, feature, category, takes_nulls, woe`` lookup table of any size."""

    columns = Param(Params._dummy(), "columns", "the categorical input columns")
    unknownValue = Param(
        Params._dummy(),
        "unknownValue",
        "the evidence of a category that was never seen",
    )
    scopes = Param(Params._dummy(), "scopes", "the number of fits held")

    def __init__(
        self,
        woe_df: DataFrame | None = None,
        columns: Sequence[str] = CATEGORICAL_PREDICTORS,
        unknown_value: float = 0.0,
        scopes: int = 1,
    ):
        super().__init__()
        self._set(
            columns=list(columns), unknownValue=float(unknown_value), scopes=scopes
        )
        self.lookup = None
        if woe_df is not None:
            entries = woe_df.withColumn(
                "category",
                expr(
                    "explode(if(takes_nulls, array(category, NULL), array(category)))"
                ),
            )
            self.lookup = Lookup(
                entries.selectExpr(
                    f"{_lookup_key_sql(SCOPE, 'feature', 'category')} AS key",
                    "woe AS value",
                )
            )

    def look_up(self, dataset: DataFrame) -> DataFrame:
        """Add WoE columns like ``transform``, but return null for unseen categories."""
        if self.lookup is None:
            raise RuntimeError(
                "No evidence has been learned; call EvidenceEncoder.fit first."
            )
        scope = row_scope_sql(self.getOrDefault(self.scopes))
        columns = self.getOrDefault(self.columns)
        keys = {
            f"woe_{name}": expr(_lookup_key_sql(scope, f"'{name}'", f"`{name}`"))
            for name in columns
        }
        return self.lookup.one(dataset, keys)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        output_cols = [f"woe_{name}" for name in self.getOrDefault(self.columns)]
        return self.look_up(dataset).fillna(
            self.getOrDefault(self.unknownValue), output_cols
        )

    def write(self) -> DefaultParamsWriter:
        return _EvidenceWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _EvidenceReader(cls)


def _lookup_key_sql(scope: str, feature: str, category: str) -> str:
    # concat_ws skips a null along with its separator, so null and the empty string get distinct keys.
    return f"concat_ws(':', string({scope}), {feature}, string({category}))"


class _EvidenceWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.lookup.table.write.parquet(f"{path}/evidence")


class _EvidenceReader(DefaultParamsReader):
    def load(self, path: str) -> EvidenceModel:
        model = super().load(path)
        model.lookup = Lookup(
            self.sparkSession.read.schema("key string, value double").parquet(
                f"{path}/evidence"
            )
        )
        return model
