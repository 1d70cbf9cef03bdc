"""Sentiment models that assign each text a ``model_label`` and a confidence, ``sentiment_score``.

As with language models, input is truncated to a maximum length, ``max_words``. Pass None to disable truncation.
"""

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, log, size

from ledgerlens.functions.columns import to_aliased_columns
from ledgerlens.functions.numbers import finite_or_null, sigmoid
from ledgerlens.functions.text import words
from ledgerlens.operators.lookup import Lookup
from ledgerlens.schema import require_columns
from ledgerlens.sources.scratch import materialize

MAX_WORDS = 512


class SentimentModel(Protocol):
    """Interface for the sentiment models used by the review jobs."""

    name: str

    def classify(self, reviews: DataFrame) -> DataFrame:
        """Add ``model_label`` (POSITIVE or NEGATIVE) and ``sentiment_score`` for each ``review_text``."""


class WordWeightModel:
    """Linear model whose log odds of positive sentiment are ``bias`` plus the sum of a text's word weights."""

    name = "word-weights"

    def __init__(
        self, weights: DataFrame, max_words: int | None = MAX_WORDS, bias: float = 0.0
    ):
        require_columns(weights, ("word", "weight"), "word weight")
        self.weights = weights
        self.max_words = max_words
        self.bias = bias
        self._lookup = Lookup(
            weights.select(
                col("word").alias("key"), finite_or_null("weight").alias("value")
            )
        )

    def classify(self, reviews: DataFrame) -> DataFrame:
        """Add ``words_read``, ``model_label`` and ``sentiment_score``. Out-of-vocabulary words have zero weight."""
        with_weights = self._lookup.each(
            reviews, _input_tokens(self.max_words), "_weights"
        )
        margin = (
            expr(
                "aggregate(_weights, 0D, (total, weight) -> total + coalesce(weight, 0D))"
            )
            + self.bias
        )
        prediction_columns = {
            "words_read": size("_weights"),
            "model_label": expr("if(_margin >= 0, 'POSITIVE', 'NEGATIVE')"),
            "sentiment_score": sigmoid(F.abs("_margin")),
        }
        return (
            with_weights.withColumn("_margin", margin)
            .withColumns(prediction_columns)
            .drop("_weights", "_margin")
        )


def learn_word_weights(
    reviews: DataFrame,
    is_positive: Column,
    max_words: int | None = MAX_WORDS,
    min_count: int = 2,
) -> WordWeightModel:
    """Train a multinomial naive Bayes model in one pass over the texts, with add-one smoothing.

    Words that occur fewer than ``min_count`` times get zero weight to avoid overfitting to individual reviews.
    """
    examples = reviews.select(
        is_positive.alias("positive"), _input_tokens(max_words).alias("words")
    )
    class_count_aggs = to_aliased_columns(
        {"praise": "count_if(positive) + 1", "blame": "count_if(NOT positive) + 1"}
    )
    word_counts = materialize(
        examples.select("positive", explode("words").alias("word"))
        .groupBy("word")
        .agg(*class_count_aggs)
        .filter(f"praise + blame - 2 >= {min_count}")
    )
    class_ratio = word_counts.selectExpr("sum(blame) / sum(praise)").scalar()
    weights = word_counts.select(
        "word", log(expr("praise / blame") * class_ratio).alias("weight")
    )
    bias = examples.agg(*class_count_aggs).selectExpr("ln(praise / blame)").first()[0]
    return WordWeightModel(weights, max_words, bias)


def _input_tokens(max_words: int | None) -> Column:
    tokens = words("review_text")
    return tokens if max_words is None else F.slice(tokens, 1, max_words)
