import random
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_overlap, col, length, levenshtein, lit

from ledgerlens.llm import frames, line_dedup
from ledgerlens.llm.edit_distance import (
    banded_distance,
    bigram_sketch,
    segment_keys,
    passes_sketch_filter,
)
from ledgerlens.llm.line_dedup import deduplicate_lines
from tests.llm.corpora import (
    documents,
    get_valid_documents,
    collect_sorted_rows,
    build_rows_with_edge_cases,
)

ALPHABET = "abé🙂"


def apply_random_edits(rng, line, num_edits):
    for _ in range(num_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos] + rng.choice(["", *ALPHABET]) + line[pos + rng.randint(0, 1) :]
        )
    return line


def is_within_edit_distance(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits or not max_edits:
        return left == right
    pos = next(
        (pos for pos, pair in enumerate(zip(left, right)) if pair[0] != pair[1]), None
    )
    return pos is None or any(
        is_within_edit_distance(left[pos + a :], right[pos + b :], max_edits - 1)
        for a, b in ((1, 1), (0, 1), (1, 0))
    )


def brute_force_line_dedup(rows, max_edits, min_chars):
    seen, results = [], {}
    for doc_id, text in dict(get_valid_documents(rows)).items():
        retained_lines = []
        num_removed = 0
        num_near_duplicates = 0
        for raw_line in text.split("\n"):
            line = raw_line.strip(" ")
            if line.encode().strip() and line in seen:
                num_removed += 1
            elif any(
                min(len(line), len(seen_line)) >= min_chars
                and is_within_edit_distance(line, seen_line, max_edits)
                for seen_line in seen
            ):
                num_removed = num_removed + 1
                num_near_duplicates = num_near_duplicates + 1
            else:
                retained_lines.append(raw_line)
            seen.append(line)
        results[doc_id] = (
            doc_id,
            num_removed,
            num_near_duplicates,
            "\n".join(retained_lines),
        )
    return [results[doc_id] for doc_id, _ in get_valid_documents(rows)]


@pytest.mark.parametrize("edits", [0, 1, 2, 4])
def test_distance_sketch_and_segments_agree_with_levenshtein(spark, edits):
    rng = random.Random(edits)
    lines = [
        "".join(
            rng.choices(
                ALPHABET, k=rng.choice([rng.randint(1, 9), rng.randint(10, 90)])
            )
        )
        for _ in range(1500)
    ]
    pairs = [
        sorted(
            (line, apply_random_edits(rng, line, rng.randint(0, edits + 3)) or "a"),
            key=len,
        )
        for line in lines
    ]
    short, long = col("short"), col("long")
    index_keys = F.slice(
        segment_keys(short, length(short), edits, lit(0)), 1, edits + 1
    )
    for row in (
        spark.createDataFrame(pairs, "short string, long string")
        .select(
            levenshtein(short, long).alias("truth"),
            array(
                banded_distance(short, long, edits), banded_distance(long, short, edits)
            ).alias("banded"),
            passes_sketch_filter(
                bigram_sketch(short), bigram_sketch(long), edits
            ).alias("allowed"),
            arrays_overlap(
                index_keys, segment_keys(long, length(long), edits, lit(0))
            ).alias("probed"),
        )
        .collect()
    ):
        if row.truth <= edits:
            assert row.banded == [row.truth] * 2 and row.allowed and row.probed
        else:
            assert min(row.banded) > edits


def test_removes_exact_and_near_duplicate_lines(spark):
    docs_df = documents(
        spark,
        [
            (2, "Copyright 2025 by the publisher\nYes\n\n  Menu \nNo\nNo"),
            (1, "Menu\n\nCopyright 2019 by the publisher\nYet"),
        ],
    )
    assert collect_sorted_rows(deduplicate_lines(docs_df), "*") == [
        (1, 0, 0, "Menu\n\nCopyright 2019 by the publisher\nYet"),
        (2, 3, 1, "Yes\n\nNo"),
    ]


def test_matches_brute_force_on_skewed_segments_without_python_udfs(
    spark, no_broadcasts, monkeypatch
):
    intermediate_dfs = []
    materialize = frames.materialize
    monkeypatch.setattr(
        frames, "materialize", lambda df: intermediate_dfs.append(df) or materialize(df)
    )
    rng = random.Random(5)
    base_lines = [
        "a shared first third " + "".join(rng.choices(ALPHABET, k=size))
        for size in (5, 30, 30, 31)
    ]
    base_lines.append("abéab" * 2)
    texts = [
        "\n".join(
            apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 5))
            for _ in range(5)
        )
        for _ in range(60)
    ]
    rows = build_rows_with_edge_cases([*texts, "x" * 10_000 + "y" + "x" * 10_000])
    deduped_df = deduplicate_lines(documents(spark, rows), min_chars=10, block_lines=16)
    assert collect_sorted_rows(deduped_df, "*") == brute_force_line_dedup(rows, 2, 10)
    for step_df in (*intermediate_dfs, deduped_df):
        plan = step_df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", plan)


def test_templated_lines_are_bucketed_by_variable_fields(spark, monkeypatch):
    captured_args = []
    original_near_copies = line_dedup._near_copies
    monkeypatch.setattr(
        line_dedup,
        "_near_copies",
        lambda *args: captured_args.extend(args) or original_near_copies(*args),
    )
    rng = random.Random(13)
    template = "This page was served to {} from {} by our network"
    lines = [
        template.format(rng.randbytes(6).hex(), rng.randbytes(6).hex())
        for _ in range(300)
    ]
    rows = list(
        enumerate(
            lines
            + [apply_random_edits(rng, line, rng.randint(1, 3)) for line in lines[:60]]
        )
    )
    assert collect_sorted_rows(
        deduplicate_lines(documents(spark, rows), block_lines=16), "*"
    ) == brute_force_line_dedup(rows, 2, 20)
    assert captured_args[0].where("blocks > 1").isEmpty()


def test_handles_empty_input(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0
