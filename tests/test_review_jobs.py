import pytest
from pyspark.sql.functions import expr, lit

from ledgerlens.ml.sentiment import WordWeightModel
from ledgerlens.operators.reviews import ReviewValidator
from ledgerlens.operators.themes import GENERAL_THEME, TopicMatcher
from ledgerlens.plans import review_store
from ledgerlens.plans import reviews as jobs
from ledgerlens.plans.review_store import STORED_COLUMNS, LoadError, load_reviews
from ledgerlens.queries import insights_sql
from ledgerlens.sources.outputs import VersionedOutput
from ledgerlens.sources.scratch import materialize
from ledgerlens.sources.tables import read_table
from tests.builders import (
    BANK_SCHEMA,
    make_timestamp,
    banks,
    make_review,
    reviews,
    table,
)
from tests.compare import assert_same, run_sql


@pytest.fixture(scope="module")
def lexicon(spark, odd_dir):
    return read_table(spark, odd_dir, "review_lexicon")


@pytest.fixture(scope="module")
def model(spark, odd_dir):
    return WordWeightModel(read_table(spark, odd_dir, "sentiment_weights"))


@pytest.fixture(scope="module")
def analysed(spark, model, lexicon):
    raw_df = reviews(
        spark,
        make_review("r1", "best app"),
        make_review("r2", "transfer failed", app_id="app.two"),
    )
    return materialize(
        jobs.with_analysis(ReviewValidator(banks(spark)).clean(raw_df), model, lexicon)
    )


def test_load_creates_store_and_is_idempotent(spark, analysed, lexicon, tmp_path):
    first, second = (
        load_reviews(analysed, banks(spark), lexicon, str(tmp_path)) for _ in range(2)
    )
    assert [
        version.read_json("verification.json")["inserted"]
        for version in (first, second)
    ] == [2, 0]
    assert_same(
        *[
            version.read_table("reviews").select(*STORED_COLUMNS)
            for version in (first, second)
        ]
    )
    assert_same(first.read_table("banks"), second.read_table("banks"))
    for view in ("sentiment_by_bank", "themes_by_bank"):
        assert dict(spark.sql(f"SELECT bank_name, reviews FROM {view}").collect()) == {
            "One": 1,
            "Two": 1,
        }


def test_themes_are_recomputed_only_when_review_or_lexicon_changes(
    spark, analysed, tmp_path, monkeypatch
):
    def make_lexicon_df(*entries):
        rows = [(keyword, "theme", topic, 1) for keyword, topic in entries]
        return table(
            spark, "keyword string, list_kind string, topic string, weight int", rows
        )

    def load_and_collect_themes(incoming_df, lexicon):
        stored_df = load_reviews(
            incoming_df, banks(spark), lexicon, str(tmp_path)
        ).read_table("reviews")
        return [
            (row.identified_theme, row.theme_keywords)
            for row in stored_df.orderBy("review_id").collect()
        ]

    entries = [("best", "Praise"), ("transfer", "Transfers")]
    assert load_and_collect_themes(analysed, make_lexicon_df(*entries)) == [
        ("Praise", "best"),
        ("Transfers", "transfer"),
    ]

    updates = {
        "review_text": lit("best again"),
        "collected_at": expr("collected_at + INTERVAL 1 DAY"),
    }
    edited_df = analysed.filter("review_id = 'r2'").withColumns(updates)
    with monkeypatch.context() as patch:
        # Patch in a matcher with a different lexicon to detect which reviews are recomputed.
        patch.setattr(
            review_store,
            "TopicMatcher",
            lambda _: TopicMatcher(make_lexicon_df(("best", "Matched"))),
        )
        reordered_lexicon = make_lexicon_df(*entries[::-1], *entries)
        assert load_and_collect_themes(edited_df, reordered_lexicon) == [
            ("Praise", "best"),
            ("Matched", "best"),
        ]

    assert load_and_collect_themes(edited_df, make_lexicon_df(("app", "Apps"))) == [
        ("Apps", "app"),
        (GENERAL_THEME, ""),
    ]


def test_load_rejects_rows_that_violate_constraints(spark, analysed, lexicon, tmp_path):
    review_df = analysed.filter("review_id = 'r1'")
    invalid_dfs = [
        review_df.withColumn("review_id", lit(None).cast("string")),
        review_df,
        review_df.withColumns({"review_id": lit("r3"), "bank_id": lit(9)}),
        review_df.withColumns({"review_id": lit("r4"), "rating": lit(6)}),
    ]
    incoming_df = analysed
    for invalid_df in invalid_dfs:
        incoming_df = incoming_df.unionByName(invalid_df)
    version = load_reviews(incoming_df, banks(spark), lexicon, str(tmp_path))
    assert [row.review_id for row in version.read_table("reviews").collect()] == ["r2"]
    reason_counts = dict(
        version.read_table("rejected").groupBy("reason").count().collect()
    )
    assert reason_counts == {
        "missing_id": 1,
        "repeated_id": 2,
        "unknown_bank": 1,
        "invalid_rating": 1,
    }


def test_banks_are_upserted_by_app_id_and_failed_load_commits_nothing(
    spark, analysed, lexicon, tmp_path
):
    load_reviews(analysed.limit(0), banks(spark), lexicon, str(tmp_path))

    conflicting_df = table(
        spark,
        BANK_SCHEMA,
        [(1, "Three", None, "app.three", make_timestamp(), make_timestamp())],
    )
    with pytest.raises(LoadError, match="bank ids"):
        load_reviews(analysed, conflicting_df, lexicon, str(tmp_path))
    assert VersionedOutput(spark, tmp_path).current().read_table("banks").count() == 2

    renumbered_df = table(
        spark,
        BANK_SCHEMA,
        [(1, "Two, renamed", None, "app.two", make_timestamp(), make_timestamp(1))],
    )
    version = load_reviews(
        analysed.filter("bank_id = 1"), renumbered_df, lexicon, str(tmp_path)
    )
    assert dict(
        version.read_table("banks").select("bank_id", "bank_name").collect()
    ) == {1: "One", 2: "Two, renamed"}
    assert version.read_table("reviews").select("review_id", "bank_id").collect() == [
        ("r1", 2)
    ]


def test_pipeline_resumes_after_failure_and_writes_all_reports(
    spark, odd_dir, model, lexicon, tmp_path, monkeypatch
):
    def run_pipeline():
        raw_df, banks_df, stored_df = (
            read_table(spark, odd_dir, name)
            for name in ("app_reviews", "banks", "stored_reviews")
        )
        return jobs.run_review_jobs(
            raw_df, banks_df, model, lexicon, str(tmp_path), "july", stored_df
        )

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(jobs, "publish_insights", None)
        run_pipeline()
    for completed_step in ("clean_reviews", "analyse_reviews", "load_reviews"):
        monkeypatch.setattr(jobs, completed_step, None)
    assert_same(
        run_pipeline(), run_sql(insights_sql.BANK_COMPARISON_AFTER_LOAD, odd_dir)
    )

    analysis, store, insights = (
        VersionedOutput(spark, tmp_path / name).current()
        for name in ("analysis", "store", "insights")
    )

    def run_reference_query(query: str, version):
        derived_columns = (
            "sentiment_label",
            "sentiment_polarity",
            "identified_theme",
            "theme_keywords",
        )
        return run_sql(
            query,
            odd_dir,
            stored_reviews=version.read_table("reviews")
            .drop(*derived_columns)
            .toArrow(),
        )

    manifest = analysis.read_json("manifest.json")
    assert (manifest["sentiment_coverage"], manifest["coverage_met"]) == (1, True)
    for name, query in {
        "bank_sentiment": insights_sql.SENTIMENT_SHARES,
        "bank_rating_sentiment": insights_sql.RATING_ALIGNMENT,
        "bank_themes": insights_sql.THEME_SHARES,
        "bank_keywords": insights_sql.TOP_TERMS,
        "bank_negative_keywords": insights_sql.TOP_NEGATIVE_TERMS,
    }.items():
        assert_same(
            analysis.read_csv(name), expected := run_reference_query(query, analysis)
        )
        assert manifest["report_rows"][name] == expected.num_rows
    for name, query in {
        "satisfaction_drivers": insights_sql.SATISFACTION_DRIVERS,
        "pain_points": insights_sql.PAIN_POINTS,
        "rating_distribution": insights_sql.RATING_DISTRIBUTION,
        "monthly_sentiment": insights_sql.MONTHLY_SENTIMENT,
        "sentiment_distribution": insights_sql.SENTIMENT_SHARES,
    }.items():
        report_df = insights.read_csv(name)
        expected_for_known_banks = run_reference_query(
            f"FROM ({query}) SEMI JOIN banks USING (bank_id)", store
        )
        assert_same(report_df, expected_for_known_banks.select(report_df.columns))
