"""Assign one topic to each review using weighted keyword matching on its full text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    lit,
    substring_index,
)

from ledgerlens.functions.columns import with_column_evaluated_once
from ledgerlens.functions.text import normalise_text, split_normalised_text
from ledgerlens.operators.lookup import Lookup
from ledgerlens.schema import require_columns

# Default topics for reviews that match no keyword.
GENERAL_THEME = "User Experience & General Satisfaction"
GENERAL_DRIVER = "Overall app satisfaction"
_DEFAULT_TOPICS = {"theme": GENERAL_THEME, "driver": GENERAL_DRIVER}

THEME_COLUMNS = ("identified_theme", "theme_score", "theme_keywords")

_MATCHES = """sort_array(filter(
    flatten(array_compact(_candidates)), entry -> contains(_text, concat(' ', entry.keyword, ' '))))"""
_BEST_TOPIC = """array_min(transform(
    transform(array_distinct(_matches.topic), topic -> filter(_matches, entry -> entry.topic = topic)),
    own -> struct(
        -aggregate(own, 0L, (total, entry) -> total + entry.weight) AS negated_score,
        own[0].topic AS topic,
        own.keyword AS keywords)))"""


class TopicMatcher:
    """Match text against the ``theme`` or ``driver`` entries of a lexicon.

    A keyword matches if its words appear consecutively in the text, and is counted once. The topic with the
    highest total weight is selected, with ties broken by name in ascending order. Keywords are indexed by
    their first word, so each text is only searched for candidate keywords.
    """

    def __init__(self, lexicon: DataFrame, kind: str = "theme"):
        require_columns(lexicon, ("keyword", "list_kind", "topic", "weight"), "lexicon")
        self.default_topic = _DEFAULT_TOPICS[kind]
        keywords_by_first_word = (
            lexicon.filter(col("list_kind") == kind)
            .withColumn("keyword", normalise_text("keyword"))
            .filter("keyword != ''")
            .withColumn("key", substring_index("keyword", " ", 1))
            .repartition("key")
            .groupBy("key", "keyword", "topic")
            .agg(F.max("weight").cast("bigint").alias("weight"))
            .groupBy("key")
            .agg(expr("collect_list(struct(keyword, topic, weight)) AS value"))
        )
        self._index = Lookup(keywords_by_first_word)

    def match(
        self, reviews: DataFrame, text: Column | str = "review_text"
    ) -> DataFrame:
        """Add ``topic``, ``topic_score`` and ``keywords`` (a sorted array of the topic's matched keywords)."""
        padded = with_column_evaluated_once(
            reviews, "_text", concat(lit(" "), normalise_text(text), lit(" "))
        )
        candidates = self._index.each(
            padded, array_distinct(split_normalised_text("_text")), "_candidates"
        )
        scored = with_column_evaluated_once(
            candidates.withColumn("_matches", expr(_MATCHES)),
            "_best",
            expr(_BEST_TOPIC),
        )
        return scored.select(
            *reviews.columns,
            coalesce("_best.topic", lit(self.default_topic)).alias("topic"),
            expr("coalesce(-_best.negated_score, 0) AS topic_score"),
            expr("coalesce(_best.keywords, array()) AS keywords"),
        )


def with_theme(
    reviews: DataFrame, matcher: TopicMatcher, text: Column | str = "review_text"
) -> DataFrame:
    """Add ``THEME_COLUMNS``, with the matched keywords as a comma-separated string."""
    values = (col("topic"), col("topic_score"), array_join("keywords", ", "))
    matched = matcher.match(reviews, text)
    return matched.withColumns(dict(zip(THEME_COLUMNS, values))).drop(
        "topic", "topic_score", "keywords"
    )


def theme_fingerprint(lexicon: DataFrame) -> str:
    """Return a hash of the lexicon's theme entries that ignores row order and duplicates."""
    entries = lexicon.filter("list_kind = 'theme'").selectExpr(
        "to_json(struct(keyword, topic, weight)) AS entry"
    )
    return str(
        entries.distinct()
        .selectExpr("sum(CAST(xxhash64(entry) AS decimal(38, 0)))")
        .first()[0]
        or 0
    )
