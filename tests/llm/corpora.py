"""Small synthetic corpora and DataFrame helpers for the tests."""

import random

import pyarrow as pa

# Null, empty and blank texts, whitespace variants, non-Latin scripts, a very long word and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Tabs\tand\x0bfeeds\x0c and\r\nbreaks  twice \n\n end ",
    "İstanbul ΣΊΣΥΦΟΣ naïve e\u0301 漢字\u3000かな \u00a0 x\u0085 y\u2003 🙂🙂 it's they'll 12345 \x00 \x1c z",
    "x" * 20_000,
    " ".join(f"long{i % 9973}" for i in range(40_000)),
]
# Column names the operators use themselves, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = "block blocks carried content count earlier grade held_out key line removed root row spans text_hash toxic"


def generate_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def table(spark, schema: dict, rows, num_partitions: int = 3):
    """Build a DataFrame partitioned by its first column, with extra columns that have conflicting names."""
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(schema.items())
    }
    conflicting_columns = {
        name: pa.array(["clash"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMN_NAMES.split()
        if name not in schema
    }
    return spark.createDataFrame(pa.table(columns | conflicting_columns)).repartition(
        num_partitions, *list(schema)[:1]
    )


def documents(spark, rows, num_partitions: int = 3):
    return table(
        spark, {"doc_id": pa.int64(), "text": pa.string()}, list(rows), num_partitions
    )


def build_rows_with_edge_cases(texts) -> list[tuple]:
    """Assign IDs starting below 0 to the texts and edge cases, then append a duplicate first row and a null-ID row."""
    rows = [(7 * i - 14, text) for i, text in enumerate([*texts, *EDGE_CASE_TEXTS])]
    return [*rows, rows[0], (None, "a row without an id")]


def get_valid_documents(rows) -> list[tuple[int, str]]:
    """Return the sorted rows with a non-null ID, replacing null texts with empty strings."""
    return sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)


def collect_sorted_rows(df, *columns) -> list[tuple]:
    return sorted(tuple(row) for row in df.select(*columns).collect())
