import random
import string
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from ledgerlens.llm.document_encoder import DocumentEncoder
from ledgerlens.llm.queries import token_store_round_trip
from ledgerlens.llm.token_store import Shard, TokenStore, write_token_store
from ledgerlens.llm.vocabularies import WORD_TOKENIZER_FILE, tokenizer_path
from ledgerlens.llm.wavelet import WaveletMatrix
from ledgerlens.sources.tables import read_table
from tests.llm.corpora import (
    documents,
    get_valid_documents,
    generate_words,
    collect_sorted_rows,
    build_rows_with_edge_cases,
)


def tokenise_with_library(rows, tokenizer_file=WORD_TOKENIZER_FILE):
    """Return the expected ``(doc_id, start, ids)`` for each document using Hugging Face ``tokenizers``."""
    tokenizer, rows = Tokenizer.from_file(
        tokenizer_path(tokenizer_file)
    ), get_valid_documents(rows)
    encodings = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4")
        for _, text in rows
    ]
    return [
        (row[0], start, ids)
        for row, start, ids in zip(
            rows, accumulate(map(len, encodings), initial=0), encodings
        )
    ]


@pytest.mark.parametrize(
    "size, largest", [(1, 0), (512, 1), (513, 255), (3000, 256), (1024, 70_000)]
)
def test_wavelet_access_count_and_occurrences_match_numpy(size, largest):
    values = np.append(
        np.random.default_rng(size).integers(0, largest + 1, size - 1), largest
    )
    matrix = WaveletMatrix.of(values)
    assert (
        matrix.values().tolist()
        == matrix.access(np.arange(size)).tolist()
        == values.tolist()
    )
    for value in {0, int(values[0]), largest, largest + 1, 1 << 40, -1}:
        assert (
            matrix.occurrences(value).tolist()
            == np.flatnonzero(values == value).tolist()
        )
        assert matrix.count(value, size // 3, size) == np.sum(
            values[size // 3 :] == value
        )


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(14)
    alphabet = [
        *"   \n\x1c\xa0aA''sté1İΣ漢\u0301\u0338",
        *string.punctuation,
        "<|endoftext|>",
        "re",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(3000)]
    texts += [
        "".join(rng.choices("abcdé ", k=3000)),
        "".join(rng.choices("abİ ", k=3000)),
    ]
    encoder = DocumentEncoder(
        Path(tokenizer_path(WORD_TOKENIZER_FILE)).read_text(), 1, by_word=True
    )
    for batch in (texts[-2:-1], texts):
        (lengths, ids), expected = encoder.encode(pa.array(batch)), [
            token_ids for _, _, token_ids in tokenise_with_library(enumerate(batch))
        ]
        assert (
            lengths.tolist() == list(map(len, expected))
            and ids.tolist() == np.concatenate(expected).tolist()
        )


def test_loading_corrupt_shard_raises():
    shard_bytes = bytearray(
        Shard(
            np.array([7]), np.array([900]), WaveletMatrix.of(np.arange(900))
        ).to_bytes()
    )
    # Flip one bit to simulate corruption.
    shard_bytes[-2] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(bytes(shard_bytes))


@pytest.mark.parametrize(
    "name, by_word", [(WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_sharded_store_queries_match_token_stream(spark, tmp_path, name, by_word):
    rng = random.Random(6)
    path = str(tmp_path / "with space")
    rows = build_rows_with_edge_cases(
        [
            "an <|endoftext|> inside",
            *(" ".join(generate_words(rng, 40)) for _ in range(50)),
        ]
    )
    write_token_store(
        documents(spark, rows), path, tokenizer_path(name), 1, by_word, shard_tokens=300
    )
    store = TokenStore(spark, path)
    expected = tokenise_with_library(rows, name)
    stream = np.concatenate([ids for _, _, ids in expected]).tolist()

    assert store.manifest.count() > 10
    assert collect_sorted_rows(store.documents(), "*") == [
        (doc_id, start, len(ids), ids.tobytes()) for doc_id, start, ids in expected
    ]
    assert (
        collect_sorted_rows(store.tokens_between(250, 1500), "*")
        == list(enumerate(stream))[250:1500]
    )
    assert dict(store.counts([1, stream[20], 10**6]).collect()) == {
        n: stream.count(n) for n in (1, stream[20], 10**6)
    }
    expected_occurrences = [
        (doc_id, offset, start + offset)
        for doc_id, start, ids in expected
        for offset in np.flatnonzero(ids == stream[20])
    ]
    assert collect_sorted_rows(store.occurrences(stream[20]), "*") == sorted(
        expected_occurrences
    )


def test_empty_input_writes_empty_store_and_overwrite_raises(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), tokenizer_path(WORD_TOKENIZER_FILE), 1
    assert write_token_store(*args).documents().count() == 0
    with pytest.raises(FileExistsError):
        write_token_store(*args)


def test_round_trip_report_matches_reference_tokenizer(spark, small_dir):
    expected = tokenise_with_library(
        read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    )
    report_df = token_store_round_trip(spark, small_dir)
    assert collect_sorted_rows(report_df, "*") == [
        (doc_id, start, len(ids), zlib.crc32(ids)) for doc_id, start, ids in expected
    ]
