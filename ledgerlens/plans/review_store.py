"""The stored bank and review tables, and the job that loads analysed reviews into them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from ledgerlens.functions.columns import to_aliased_columns
from ledgerlens.operators.joins import join_table
from ledgerlens.operators.lookup import Lookup
from ledgerlens.operators.review_reports import sentiment_shares, theme_shares
from ledgerlens.operators.reviews import VALID_RATING, upsert, with_polarity
from ledgerlens.operators.themes import TopicMatcher, theme_fingerprint, with_theme
from ledgerlens.schema import REVIEW_CONTENT
from ledgerlens.session import run_in_parallel
from ledgerlens.sources.outputs import VersionedOutput, Version
from ledgerlens.sources.scratch import materialize

PREDICTION_COLUMNS = ("model_label", "sentiment_score")
ANALYSIS_COLUMNS = (
    *PREDICTION_COLUMNS,
    "sentiment_label",
    "sentiment_polarity",
    "identified_theme",
    "theme_keywords",
)
STORED_COLUMNS = (
    "review_id",
    *REVIEW_CONTENT,
    *ANALYSIS_COLUMNS,
    "created_at",
    "updated_at",
)
BANK_COLUMNS = (
    "bank_id",
    "bank_name",
    "app_name",
    "app_id",
    "created_at",
    "updated_at",
)

_THEME = ("identified_theme", "theme_keywords")


class LoadError(RuntimeError):
    """Raised when a load fails verification and is not committed."""


def load_reviews(
    analysed: DataFrame,
    banks: DataFrame,
    lexicon: DataFrame,
    store_path: str,
    run_name: str = "",
    initial: DataFrame | None = None,
) -> Version:
    """Upsert banks and then reviews, committing both tables together after verification passes.

    Creates the store if it does not exist, seeded with the ``initial`` reviews if given. Themes always reflect
    the current lexicon: they are computed for new and updated reviews, and for all reviews when the lexicon's
    themes have changed since the last load. ``analysed`` is read more than once and should be materialized.

    Publishes ``banks``, ``reviews`` (with this load's ``merge_action``), ``rejected`` and
    ``verification.json``, and registers temporary views with ``create_views``.
    """
    spark = analysed.sparkSession
    output = VersionedOutput(spark, store_path)
    matcher = TopicMatcher(lexicon)
    fingerprint = theme_fingerprint(lexicon)
    if output.versions:
        previous_version = output.current()
        old_banks = previous_version.read_table("banks")
        old_reviews = previous_version.read_table("reviews")
        if (
            previous_version.read_json("verification.json").get("theme_fingerprint")
            != fingerprint
        ):
            old_reviews = _with_null_themes(old_reviews)
    else:
        empty_reviews = analysed.limit(0).selectExpr(
            "*", "collected_at AS created_at", "collected_at AS updated_at"
        )
        old_banks = banks.limit(0)
        old_reviews = _with_null_themes(empty_reviews if initial is None else initial)

    with output.publish(run_name) as version:
        new_banks = version.write_table("banks", _upsert_banks(old_banks, banks))
        validated = _with_rejection_reason(analysed, banks, new_banks)
        incoming = _with_null_themes(validated.filter("reason IS NULL"))
        merged = upsert(
            old_reviews,
            incoming,
            "review_id",
            REVIEW_CONTENT,
            "collected_at",
            PREDICTION_COLUMNS + _THEME,
        )
        enriched = _fill_missing_themes(with_polarity(merged), matcher).select(
            *STORED_COLUMNS, "merge_action"
        )
        new_reviews, rejected_count, previous_count, input_count = run_in_parallel(
            spark,
            [
                lambda: version.write_table("reviews", enriched),
                lambda: version.write_table(
                    "rejected", validated.filter("reason IS NOT NULL")
                ).count(),
                old_reviews.count,
                analysed.count,
            ],
        )
        metrics = _verify_load(
            new_reviews, new_banks, previous_count, input_count - rejected_count
        )
        version.write_json(
            "verification.json",
            {**metrics, "rejected": rejected_count, "theme_fingerprint": fingerprint},
        )
    create_views(version)
    return version


def preview_merge(
    cleaned: DataFrame, stored_reviews: DataFrame, output: str
) -> Version:
    """Dry-run a merge: publish the resulting ``reviews`` with ``merge_action``, leaving the inputs unchanged."""
    with VersionedOutput(cleaned.sparkSession, output).publish() as version:
        version.write_table(
            "reviews",
            upsert(
                stored_reviews, cleaned, "review_id", REVIEW_CONTENT, "collected_at"
            ),
        )
    return version


def create_views(version: Version) -> None:
    """Register the ``sentiment_by_bank`` and ``themes_by_bank`` temporary views over a version of the store."""
    reviews = version.read_table("reviews")
    bank_names = version.read_table("banks").select("bank_id", "bank_name")
    for view_name, build_report in (
        ("sentiment_by_bank", sentiment_shares),
        ("themes_by_bank", theme_shares),
    ):
        build_report(reviews).join(
            bank_names, "bank_id", "left"
        ).createOrReplaceTempView(view_name)


def _with_null_themes(reviews: DataFrame) -> DataFrame:
    return reviews.withColumns(dict.fromkeys(_THEME, lit(None).cast("string")))


def _fill_missing_themes(reviews: DataFrame, matcher: TopicMatcher) -> DataFrame:
    """Fill in missing themes in a single scan, skipping text matching for reviews that already have one."""
    df = reviews.withColumn(
        "known", when(col("identified_theme").isNotNull(), struct(*_THEME))
    )
    matched = with_theme(df, matcher, when(col("known").isNull(), col("review_text")))
    return matched.withColumns(
        {name: coalesce(f"known.{name}", name) for name in _THEME}
    )


def _upsert_banks(stored_banks: DataFrame, incoming_banks: DataFrame) -> DataFrame:
    """Upsert banks by ``app_id``. Existing apps keep their ``bank_id`` because stored reviews reference it."""
    stored_ids = stored_banks.selectExpr("app_id", "bank_id AS known_id")
    incoming_banks = incoming_banks.join(stored_ids, "app_id", "left").withColumn(
        "bank_id", coalesce("known_id", "bank_id")
    )
    merged = upsert(
        stored_banks,
        incoming_banks,
        "app_id",
        ["bank_name", "app_name"],
        "updated_at",
        carried=["bank_id"],
    )
    return merged.select(*BANK_COLUMNS)


def _with_rejection_reason(
    analysed: DataFrame, incoming_banks: DataFrame, stored_banks: DataFrame
) -> DataFrame:
    """Map each review's ``bank_id`` to the stored id and add a rejection ``reason`` (null for valid rows)."""
    stored_ids = stored_banks.selectExpr("app_id", "bank_id AS stored_id")
    grouped_ids = incoming_banks.join(stored_ids, "app_id").groupBy(
        F.expr("string(bank_id) AS key")
    )
    mapped_reviews = Lookup(grouped_ids.agg(F.min("stored_id").alias("value"))).one(
        analysed, {"stored_id": F.expr("string(bank_id)")}
    )
    duplicate_ids = materialize(
        analysed.groupBy("review_id")
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )
    reason = f"""CASE WHEN review_id IS NULL THEN 'missing_id'
        WHEN copies > 1 THEN 'repeated_id'
        WHEN stored_id IS NULL THEN 'unknown_bank'
        WHEN NOT {VALID_RATING} THEN 'invalid_rating' END"""
    return (
        join_table(
            mapped_reviews, duplicate_ids, ["review_id"], "left", key_rows="copies"
        )
        .withColumns(
            {"reason": F.expr(reason), "bank_id": coalesce("stored_id", "bank_id")}
        )
        .select(*analysed.columns, "reason")
    )


def _verify_load(
    reviews: DataFrame, banks: DataFrame, previous_count: int, accepted_count: int
) -> dict:
    """Verify the written tables. Existing reviews of retired banks are counted but do not fail the load."""
    bank_aggregations = {
        "reviews": "count(*)",
        **{
            action: f"count_if(merge_action = '{action}')"
            for action in ("inserted", "updated", "kept")
        },
    }
    total_exprs = {
        "unknown_bank_reviews": "if(known, 0, reviews)",
        "unknown_bank_loaded": "if(known, 0, inserted + updated)",
        **{name: name for name in bank_aggregations},
    }
    counts_df = (
        reviews.groupBy("bank_id")
        .agg(*to_aliased_columns(bank_aggregations))
        .join(
            banks.select("bank_id", lit(True).alias("known")).distinct(),
            "bank_id",
            "left",
        )
        .agg(
            *to_aliased_columns(
                {
                    name: f"coalesce(sum({expr}), 0)"
                    for name, expr in total_exprs.items()
                }
            )
        )
    )
    counts, distinct_review_count, bank_id_check = run_in_parallel(
        reviews.sparkSession,
        [
            counts_df.first,
            reviews.select("review_id").distinct().count,
            banks.selectExpr(
                "count(*) = count(DISTINCT bank_id) AS are_distinct"
            ).first,
        ],
    )
    checks = {
        "every stored review is still there": counts.reviews - counts.inserted
        == previous_count,
        "every admitted review was merged": counts.reviews - counts.kept
        == accepted_count,
        "review ids are distinct": counts.reviews == distinct_review_count,
        "bank ids are distinct": bank_id_check.are_distinct,
        "loaded reviews refer to known banks": counts.unknown_bank_loaded == 0,
    }
    if failed_checks := [check for check, passed in checks.items() if not passed]:
        raise LoadError(
            f"The load was not committed. These checks failed: {'; '.join(failed_checks)}"
        )
    return {**counts.asDict(), "checks": checks}
