import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from ledgerlens.llm.bpe import (
    PRE_TOKEN_PATTERN,
    decode_documents,
    encode_documents,
    load_ranks,
)
from ledgerlens.llm.queries import bpe_round_trip
from ledgerlens.llm.rank_queue import RankQueue, merge_pairs
from ledgerlens.llm.vocabularies import BYTE_RANKS_FILE, PieceCache, tokenizer_path
from ledgerlens.sources.tables import read_table
from tests.llm.corpora import (
    documents,
    get_valid_documents,
    collect_sorted_rows,
    build_rows_with_edge_cases,
)


@pytest.fixture(scope="module")
def ranks():
    return load_ranks(tokenizer_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_rank_queue_orders_by_rank_then_position():
    queue, popped = RankQueue(100_000), []
    for entry in [(99_999, 0), (256, 7), (256, 2), (255, 9)]:
        queue.push(*entry)
    for entry in queue.drain():
        popped.append(entry)
        if entry == (256, 2):
            queue.push(0, 5)
    assert popped == [(255, 9), (256, 2), (0, 5), (256, 7), (99_999, 0)]


def test_merge_pairs_matches_tiktoken_on_long_pre_tokens(ranks, library):
    queue = RankQueue(max(ranks.values()) + 1)
    for piece in (
        "a" * 30_001,
        "".join(random.Random(8).choices("etaoinsé", k=30_000)),
        "=" * 999,
        " " * 777,
    ):
        assert merge_pairs(piece.encode(), ranks, queue) == library(piece)


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks, library, packed):
    rng = random.Random(9)
    alphabet = [
        *"    \n\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000''stdl1٣.é漢🙂、…",
        "re",
        "ll",
    ]
    random_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(2000)
    ]
    rows = build_rows_with_edge_cases(["<|endoftext|>", *random_texts])
    decoded_df = decode_documents(
        encode_documents(documents(spark, rows), ranks, packed), ranks
    )
    expected = [
        (doc_id, library(text), text.encode())
        for doc_id, text in get_valid_documents(rows)
    ]
    assert collect_sorted_rows(decoded_df, "*") == [
        (doc_id, len(ids), np.array(ids, "<u4").tobytes() if packed else ids, text)
        for doc_id, ids, text in expected
    ]


def test_decode_handles_null_ids_unknown_ids_and_empty_input(spark, ranks):
    rows = [(1, None, "clash"), (2, [ranks[b"a"], -1, None, 10**6], "clash")]
    decoded_df = decode_documents(
        spark.createDataFrame(
            rows, "doc_id long, token_ids array<int>, decoded string"
        ),
        ranks,
    )
    assert collect_sorted_rows(decoded_df, "doc_id", "decoded") == [
        (1, b""),
        (2, "a\ufffd\ufffd\ufffd".encode()),
    ]
    assert (
        decode_documents(encode_documents(documents(spark, []), ranks), ranks).count()
        == 0
    )


def test_full_cache_stays_bounded_and_returns_correct_ids():
    encoded = []

    def encode(pieces):
        encoded.extend(map(int, pieces.to_pylist()))
        return np.array(encoded[-len(pieces) :]), np.arange(len(pieces) + 1)

    cache = PieceCache(capacity_bytes=400)
    for expected_ids in ([0, *range(start, start + 8)] for start in range(0, 100, 4)):
        ids, _ = cache.token_ids(
            pa.array([b"%d" % token_id for token_id in expected_ids]),
            np.array([0, 9]),
            encode,
        )
        assert ids.tolist() == expected_ids and cache.nbytes < 650
    assert encoded.count(0) == 1


def test_round_trip_report_matches_tiktoken(spark, data_dir, library):
    expected = []
    for doc_id, text in get_valid_documents(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    ):
        ids = np.array(library(text), "<u4")
        expected.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
    assert collect_sorted_rows(bpe_round_trip(spark, data_dir), "*") == expected
