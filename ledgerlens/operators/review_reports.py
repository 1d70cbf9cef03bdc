"""Per-bank reports on reviews processed by ``with_polarity``.

Each report reduces the reviews with one map-side aggregation. Shares and ranks use windows over the small
aggregated result, never over individual reviews, so data skew towards one bank does not slow them down.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, trunc

from ledgerlens.functions.columns import to_aliased_columns
from ledgerlens.operators.reviews import VALID_RATING
from ledgerlens.operators.themes import GENERAL_THEME, TopicMatcher, with_theme
from ledgerlens.schema import BANK

SENTIMENTS = ("positive", "neutral", "negative")
DRIVER_KEYWORDS = 5
PAIN_KEYWORDS = 3

_REVIEWS = {"reviews": "count(*)"}
_MEAN_POLARITY = {"mean_polarity": "avg(sentiment_polarity)"}
_SENTIMENT_COUNTS = {
    f"{label}_reviews": f"count_if(sentiment_label = '{label}')" for label in SENTIMENTS
}
_SENTIMENT_SHARES = {
    f"{label}_share": f"count_if(sentiment_label = '{label}') / count(*)"
    for label in SENTIMENTS
}


def sentiment_shares(reviews: DataFrame) -> DataFrame:
    """Count reviews by sentiment, per bank and overall, with the share of each bank's reviews that are labelled."""
    counts = (
        reviews.fillna({"sentiment_label": "unlabelled"})
        .groupBy(BANK, "sentiment_label")
        .agg(*to_aliased_columns(_REVIEWS))
    )
    bank_window = f"OVER (PARTITION BY {BANK})"
    coverage_expr = f"sum(if(sentiment_label = 'unlabelled', 0, reviews)) {bank_window} / sum(reviews) {bank_window} AS coverage"
    return counts.select(
        "*",
        _share_of_bank(),
        expr(coverage_expr),
        *_overall_count_and_share(reviews, "sentiment_label"),
    )


def theme_shares(reviews: DataFrame, themes: TopicMatcher | None = None) -> DataFrame:
    """Compute the review count, share and mean polarity of each theme, per bank and overall.

    ``themes`` is required unless the reviews already have an ``identified_theme`` column.
    """
    themed_reviews = with_theme(reviews, themes) if themes else reviews
    agg_exprs = {
        **_REVIEWS,
        "polarity": "sum(sentiment_polarity)",
        "verdicts": "count(sentiment_polarity)",
    }
    theme_window = "OVER (PARTITION BY identified_theme)"
    return (
        themed_reviews.groupBy(BANK, "identified_theme")
        .agg(*to_aliased_columns(agg_exprs))
        .select(
            BANK,
            "identified_theme",
            "reviews",
            _share_of_bank(),
            expr("try_divide(polarity, verdicts) AS mean_polarity"),
            *_overall_count_and_share(reviews, "identified_theme"),
            expr(
                f"try_divide(sum(polarity) {theme_window}, sum(verdicts) {theme_window}) AS overall_mean_polarity"
            ),
        )
    )


def leading_issue(reviews: DataFrame, themes: TopicMatcher) -> DataFrame:
    """Return each bank's most frequent theme other than ``GENERAL_THEME``, with its share of all the bank's reviews."""
    return (
        with_theme(reviews, themes)
        .groupBy(BANK, "identified_theme")
        .agg(*to_aliased_columns({**_REVIEWS, **_MEAN_POLARITY}))
        .select(BANK, "identified_theme", "reviews", _share_of_bank(), "mean_polarity")
        .filter(col("identified_theme") != GENERAL_THEME)
        .withColumn("rank", _rank_in_bank("identified_theme"))
        .filter("rank = 1")
        .drop("rank")
    )


def rating_alignment(reviews: DataFrame) -> DataFrame:
    """Aggregate sentiment per bank and star rating to show how well the text agrees with the rating."""
    agg_exprs = {**_REVIEWS, **_SENTIMENT_SHARES, **_MEAN_POLARITY}
    return (
        reviews.filter(VALID_RATING)
        .groupBy(BANK, "rating")
        .agg(*to_aliased_columns(agg_exprs))
    )


def bank_scorecard(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Compute review count, mean rating, sentiment shares and mean polarity per bank, including unreviewed banks."""
    agg_exprs = {
        **_REVIEWS,
        "average_rating": f"avg(if({VALID_RATING}, rating, NULL))",
        **{
            name: _SENTIMENT_SHARES[name]
            for name in ("positive_share", "negative_share")
        },
        **_MEAN_POLARITY,
    }
    bank_metrics = reviews.groupBy(BANK).agg(*to_aliased_columns(agg_exprs))
    return (
        banks.select(BANK, "bank_name")
        .join(bank_metrics, BANK, "left")
        .fillna({"reviews": 0})
    )


def rating_distribution(reviews: DataFrame, banks: DataFrame) -> DataFrame:
    """Count each bank's reviews by star rating, with a row for each of the five ratings."""
    counts = (
        reviews.filter(VALID_RATING)
        .groupBy(BANK, "rating")
        .agg(*to_aliased_columns(_REVIEWS))
    )
    return (
        banks.selectExpr(BANK, "explode(sequence(1, 5)) AS rating")
        .join(counts, [BANK, "rating"], "left")
        .fillna({"reviews": 0})
        .selectExpr(
            "*",
            f"try_divide(reviews, sum(reviews) OVER (PARTITION BY {BANK})) AS share",
        )
    )


def monthly_sentiment(reviews: DataFrame) -> DataFrame:
    """Aggregate each bank's sentiment for every calendar month in which it has reviews."""
    dated_reviews = reviews.filter("review_date IS NOT NULL")
    agg_exprs = {**_REVIEWS, **_SENTIMENT_COUNTS, **_MEAN_POLARITY}
    return dated_reviews.groupBy(
        BANK, trunc("review_date", "month").alias("month_start")
    ).agg(*to_aliased_columns(agg_exprs))


def monthly_issue_trend(reviews: DataFrame, themes: TopicMatcher) -> DataFrame:
    """Compare complaints per bank, theme and month with the previous calendar month, omitting ``GENERAL_THEME``."""
    complaint_text = expr("if(sentiment_label = 'negative', review_text, NULL)")
    counts = (
        themes.match(reviews.filter("review_date IS NOT NULL"), complaint_text)
        .groupBy(
            BANK,
            col("topic").alias("identified_theme"),
            trunc("review_date", "month").alias("month_start"),
        )
        .agg(*to_aliased_columns(_REVIEWS))
        .withColumn("month_no", expr("12 * year(month_start) + month(month_start)"))
    )

    def monthly_total_sql(months_back: int, *keys: str) -> str:
        frame = f"RANGE BETWEEN {months_back} PRECEDING AND {months_back} PRECEDING"
        return f"sum(reviews) OVER (PARTITION BY {', '.join(keys)} ORDER BY month_no {frame})"

    previous_count_expr = (
        f"coalesce({monthly_total_sql(1, BANK, 'identified_theme')}, 0)"
    )
    return counts.selectExpr(
        BANK,
        "identified_theme",
        "month_start",
        "reviews AS complaints",
        f"reviews / {monthly_total_sql(0, BANK)} AS share",
        f"{previous_count_expr} AS previous_complaints",
        f"{previous_count_expr} / {monthly_total_sql(1, BANK)} AS previous_share",
    ).filter(col("identified_theme") != GENERAL_THEME)


def satisfaction_drivers(
    reviews: DataFrame, drivers: TopicMatcher, max_keywords: int = DRIVER_KEYWORDS
) -> DataFrame:
    """Rank the topics of each bank's positive reviews, with their most frequent keywords."""
    topics = _topics_per_bank(
        reviews.filter("sentiment_label = 'positive'"), drivers, max_keywords
    )
    rank = _rank_in_bank("topic").alias("driver_rank")
    return topics.select(
        BANK, col("topic").alias("driver"), rank, "reviews", "share", "keywords"
    )


def pain_points(
    reviews: DataFrame, themes: TopicMatcher, max_keywords: int = PAIN_KEYWORDS
) -> DataFrame:
    """Rank each bank's negative review themes, omitting ``GENERAL_THEME``, with mean polarity and top keywords."""
    topics = _topics_per_bank(
        reviews.filter("sentiment_label = 'negative'"), themes, max_keywords
    )
    return topics.filter(col("topic") != GENERAL_THEME).select(
        BANK,
        col("topic").alias("identified_theme"),
        _rank_in_bank("topic").alias("pain_rank"),
        "reviews",
        "share",
        "mean_polarity",
        "keywords",
    )


def bank_comparison(
    scorecard: DataFrame, ranked_drivers: DataFrame, ranked_pain_points: DataFrame
) -> DataFrame:
    """Join each bank's top satisfaction driver and top pain point to the scorecard."""
    top_driver = ranked_drivers.filter("driver_rank = 1").selectExpr(
        BANK, "driver AS top_driver", "share AS top_driver_share"
    )
    top_pain_point = ranked_pain_points.filter("pain_rank = 1").selectExpr(
        BANK, "identified_theme AS top_pain_point", "share AS top_pain_share"
    )
    return scorecard.join(top_driver, BANK, "left").join(top_pain_point, BANK, "left")


def _share_of_bank() -> Column:
    return expr(f"reviews / sum(reviews) OVER (PARTITION BY {BANK}) AS share")


def _rank_in_bank(tiebreak_col: str) -> Column:
    return row_number().over(
        Window.partitionBy(BANK).orderBy(desc("reviews"), tiebreak_col)
    )


def _overall_count_and_share(reviews: DataFrame, column: str) -> list[Column]:
    """Return columns for each value's review count across all banks and its share of all reviews."""
    count = F.sum("reviews").over(Window.partitionBy(column))
    return [
        count.alias("overall_reviews"),
        (count / reviews.agg(F.count("*")).scalar()).alias("overall_share"),
    ]


def _topics_per_bank(
    reviews: DataFrame, matcher: TopicMatcher, max_keywords: int
) -> DataFrame:
    """Count topics and keywords in one pass. Only a review's first keyword row counts towards its topic."""
    matches = matcher.match(reviews).selectExpr(
        BANK,
        "topic",
        "sentiment_polarity",
        "posexplode_outer(keywords) AS (place, keyword)",
    )
    keyword_agg_exprs = {
        "matches": "count(keyword)",
        "reviews": "count_if(coalesce(place, 0) = 0)",
        "polarity": "sum(if(coalesce(place, 0) = 0, sentiment_polarity, 0D))",
    }
    keyword_rank_window = Window.partitionBy(BANK, "topic").orderBy(
        desc("matches"), "keyword"
    )
    top_keywords_expr = (
        f"collect_list(struct(rank, keyword)) FILTER (WHERE rank <= {max_keywords})"
    )
    topic_agg_exprs = {
        "mean_polarity": "sum(polarity) / sum(reviews)",
        "reviews": "sum(reviews)",
        "keywords": f"array_join(sort_array({top_keywords_expr}).keyword, ', ')",
    }
    return (
        matches.groupBy(BANK, "topic", "keyword")
        .agg(*to_aliased_columns(keyword_agg_exprs))
        .repartition(BANK)
        .withColumn("rank", row_number().over(keyword_rank_window))
        .groupBy(BANK, "topic")
        .agg(*to_aliased_columns(topic_agg_exprs))
        .select("*", _share_of_bank())
    )
