import pytest
from pyspark.sql.functions import col, spark_partition_id

from ledgerlens.operators.joins import join_table, latest_per_key
from ledgerlens.operators.lookup import Lookup
from ledgerlens.session import setting
from ledgerlens.sources.scratch import materialize
from tests.builders import table
from tests.compare import assert_same, index_by_key


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share a hot key and a quarter have a null key."""
    return spark.range(4000).selectExpr(
        "id", "CASE id % 4 WHEN 0 THEN id WHEN 1 THEN NULL ELSE 1 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, large_tables, skewed, how):
    values_df = materialize(spark.range(1000).selectExpr("id AS key", "-id AS value"))
    assert_same(
        join_table(skewed, values_df, ["key"], how), skewed.join(values_df, "key", how)
    )


def test_hot_and_null_keys_are_distributed_across_partitions(
    spark, large_tables, skewed
):
    key_counts_df = materialize(skewed.filter("key IS NOT NULL").groupBy("key").count())
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = join_table(
            skewed, key_counts_df, ["key"], "left", key_rows="count", spread_by=["id"]
        )
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        )
    assert sum(partition_sizes.values()) == 4000
    assert max(partition_sizes.values()) < 1000


@pytest.mark.parametrize("is_large", [False, True])
def test_lookup(spark, request, is_large):
    if is_large:
        request.getfixturevalue("large_tables")
    entries = [("a", 0.1 + 0.2), ("", 2.0), ('ü"😡', 3.0), ("n", None), (None, 4.0)]
    lookup = Lookup(table(spark, "key string, value double", entries))
    df = table(
        spark,
        "id int, key string, keys array<string>",
        [
            (1, "a", ["", "x", "a", ""]),
            (2, 'ü"😡', []),
            (3, None, ["n"]),
            (4, "A", ["", "x", "a", ""]),
        ],
    )
    rows_by_id = index_by_key(
        lookup.each(lookup.one(df, {"one": col("key")}), col("keys"), "each"), "id"
    )
    assert {
        row_id: (row["one"], row["each"]) for row_id, row in rows_by_id.items()
    } == {
        1: (0.1 + 0.2, [2.0, None, 0.1 + 0.2, 2.0]),
        2: (3.0, []),
        3: (None, [None]),
        4: (None, [2.0, None, 0.1 + 0.2, 2.0]),
    }


def test_latest_per_key_keeps_whole_rows(spark):
    df = table(
        spark,
        "note string, key string, version int",
        [("old", "a", 1), (None, "a", 2), ("only", None, 1)],
    )
    assert set(latest_per_key(df, ["key"], "version").collect()) == {
        (None, "a", 2),
        ("only", None, 1),
    }
