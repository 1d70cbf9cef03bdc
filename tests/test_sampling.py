import math
from collections import Counter

import pytest
from ledgerlens.queries import modelling
from ledgerlens.sources.tables import read_table
from tests.builders import table
from tests.compare import assert_same, collect_records


def assert_balanced_fold_sizes(sizes_by_label: dict[int, list[int]]) -> None:
    total_count = sum(map(sum, sizes_by_label.values()))
    test_count = sum(sizes[0] for sizes in sizes_by_label.values())
    assert test_count == math.ceil(total_count / 5)
    for sizes in sizes_by_label.values():
        assert abs(sizes[0] - test_count * sum(sizes) / total_count) < 1
    for fold_sizes in (
        *(sizes[1:] for sizes in sizes_by_label.values()),
        [sum(counts) for counts in zip(*sizes_by_label.values())][1:],
    ):
        assert max(fold_sizes) - min(fold_sizes) <= 1


def assert_stratified_folds(folds_df) -> None:
    rows = collect_records(folds_df)
    assert all((row["split_name"] == "test") == (row["fold"] is None) for row in rows)
    counts = Counter((row["is_high_risk"], row["fold"]) for row in rows)
    assert_balanced_fold_sizes(
        {
            label: [counts[label, fold] for fold in (None, 0, 1, 2, 3, 4)]
            for label in (0, 1)
        }
    )


def test_folds_are_stratified_and_match_train_test_split(spark, data_dir):
    folds_df = modelling.stratified_folds(spark, data_dir)
    assert_stratified_folds(folds_df)
    assert_same(folds_df.drop("fold"), modelling.stratified_split(spark, data_dir))
