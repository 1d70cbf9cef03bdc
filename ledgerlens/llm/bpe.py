"""Byte-level BPE encoding and decoding of a corpus using a merge rank file. Neither requires a shuffle."""

import base64
from collections.abc import Iterator, Mapping
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from ledgerlens.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    flatten_binary_column,
    to_list_column,
)
from ledgerlens.llm.batches import release_memory, rebatch_by_text_size
from ledgerlens.llm.frames import select_texts
from ledgerlens.llm.rank_queue import RankQueue, merge_pairs
from ledgerlens.llm.vocabularies import (
    TOKEN_ID,
    EncodedTexts,
    PieceCache,
    once_per_worker,
    pack_token_ids,
    unpack_token_ids,
)
from ledgerlens.llm.words import NOT_SPACE

# The pre-tokenisation pattern that byte-level rank files assume.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
_PIECE_CACHE_BYTES = 8 << 20
_PRE_TOKEN_CACHE_BYTES = 40 << 20
_DECODE_BATCH_ROWS = 512


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one Base64 token and its rank per line. The rank is also the token id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            f"{path} is not a byte-level vocabulary: some single bytes have no rank"
        )
    return ranks


def encode_documents(
    docs: DataFrame, ranks: Mapping[bytes, int], packed: bool = False
) -> DataFrame:
    """Encode each row as ``doc_id``, ``n_tokens`` and ``token_ids``. Special tokens are treated as ordinary text.

    Token ids are an array, or a binary value of little-endian 32-bit integers if ``packed`` is set. Null and empty
    texts produce no tokens, and texts and pre-tokens are never truncated. Duplicate rows are each encoded,
    rows with a null ``doc_id`` are dropped, and other columns are ignored.
    """
    get_encoder = once_per_worker(docs.sparkSession, lambda: _Encoder(ranks))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            ids, offsets = get_encoder().encode(batch["text"])
            column = (
                pack_token_ids(ids, offsets)
                if packed
                else to_list_column(ids.view(np.int32), offsets)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "token_ids": column,
                }
            )

    ids_type = "binary" if packed else "array<int>"
    return select_texts(docs).mapInArrow(
        encode_batches, f"doc_id long, n_tokens long, token_ids {ids_type}"
    )


def decode_documents(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` (array or packed) to bytes, adding or replacing the ``decoded`` column.

    Null ``token_ids`` decode to empty bytes. An out-of-vocabulary id decodes to U+FFFD.
    """
    id_to_token = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        id_to_token[rank] = token

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pa.array(id_to_token, pa.large_binary())
        for batch in batches:
            release_memory()
            for start in range(0, batch.num_rows, _DECODE_BATCH_ROWS):
                chunk = batch.slice(start, _DECODE_BATCH_ROWS)
                ids, offsets = _flatten_token_ids(chunk["token_ids"])
                data, byte_offsets = flatten_binary_column(
                    vocabulary.take(np.minimum(ids, len(id_to_token) - 1))
                )
                yield chunk.append_column(
                    "decoded",
                    to_binary_column(data, byte_offsets[offsets]).cast(pa.binary()),
                )

    encoded_df = encoded_df.drop("decoded")
    return encoded_df.mapInArrow(
        decode_batches,
        StructType([*encoded_df.schema, StructField("decoded", BinaryType())]),
    )


class _Encoder:
    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._split = regex.compile(PRE_TOKEN_PATTERN).findall
        self._pieces = PieceCache(_PIECE_CACHE_BYTES)
        self._pre_tokens = PieceCache(_PRE_TOKEN_CACHE_BYTES)

    def encode(self, texts: pa.Array) -> EncodedTexts:
        """Return the concatenated token ids of all texts and the per-text offsets.

        Whitespace that follows a non-whitespace character always starts a pre-token. Texts are split at these
        boundaries so that the regex and the merges run once per distinct piece.
        """
        data, text_offsets = flatten_binary_column(texts)
        is_non_space = np.frombuffer(data.translate(NOT_SPACE), bool)
        space_starts = np.flatnonzero(is_non_space[1:-1] & ~is_non_space[2:]) + 2
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_starts] = ~np.isin(
            np.frombuffer(data, np.uint8)[space_starts - 2], _WIDE_SPACE_BYTES
        )
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_column(data, piece_offsets)
        return self._pieces.token_ids(
            pieces, np.searchsorted(piece_offsets, text_offsets), self._encode_pieces
        )

    def _encode_pieces(self, pieces: pa.Array) -> EncodedTexts:
        split_pieces = list(
            map(self._split, pieces.cast(pa.string()).to_numpy(zero_copy_only=False))
        )
        pre_tokens = pa.array(chain.from_iterable(split_pieces))
        return self._pre_tokens.token_ids(
            pre_tokens,
            lengths_to_offsets(list(map(len, split_pieces))),
            self._encode_pre_tokens,
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> EncodedTexts:
        ids, offsets = [], [0]
        for pre_token in pre_tokens.to_numpy(zero_copy_only=False):
            ids += merge_pairs(pre_token, self._ranks, self._queue)
            offsets.append(len(ids))
        return np.array(ids, TOKEN_ID), np.array(offsets)


def _flatten_token_ids(column: pa.Array) -> EncodedTexts:
    if pa.types.is_list(column.type):
        ids = column.flatten().fill_null(-1).to_numpy().astype(TOKEN_ID)
        return ids, lengths_to_offsets(
            pc.list_value_length(column).fill_null(0).to_numpy()
        )
    return unpack_token_ids(column)
