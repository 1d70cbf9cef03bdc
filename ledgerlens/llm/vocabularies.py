"""Tokenizer files, and a cache that lets a worker tokenise each distinct piece of text only once."""

import os
from array import array
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from ledgerlens.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    flatten_binary_column,
    concat_ranges,
)
from ledgerlens.llm.words import Words

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_ID = np.dtype("<u4")
CACHE_BYTES = 64 << 20

T = TypeVar("T")
# The concatenated token ids of a batch of texts, and the offsets that delimit each text.
EncodedTexts = tuple[np.ndarray, np.ndarray]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def once_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for a lazy singleton, so consecutive tasks in a Python worker share it and its caches.

    The instance is stored in the worker's copy of an empty broadcast, which Spark evicts when the worker moves on.
    """
    holder = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not holder.value:
            holder.value.append(factory())
        return holder.value[0]

    return get_or_create


class _GrowableBinaryColumn:
    """A binary column backed by buffers that grow in place. The first value is empty."""

    def __init__(self):
        self._data = bytearray()
        self._bounds = array("q", [0, 0])

    @property
    def nbytes(self) -> int:
        return len(self._data) + len(self._bounds) * self._bounds.itemsize

    def take(self, rows: np.ndarray) -> pa.Array:
        return to_binary_column(self._data, np.frombuffer(self._bounds, np.int64)).take(
            rows
        )

    def extend(self, values: pa.Array) -> None:
        data, offsets = flatten_binary_column(values)
        self._bounds.frombytes((offsets[1:] + len(self._data)).tobytes())
        self._data += data

    def keep_first(self, count: int) -> None:
        del self._data[self._bounds[count] :], self._bounds[count + 1 :]


class PieceCache:
    """An array-backed cache of token ids per piece. When full it evicts the newer half, as frequent pieces come early."""

    def __init__(self, capacity_bytes: int = CACHE_BYTES):
        self._capacity_bytes = capacity_bytes
        self._pieces = _GrowableBinaryColumn()
        self._ids = _GrowableBinaryColumn()
        # The empty piece is a sentinel with the maximum hash, which keeps every binary search in bounds.
        self._hashes = np.array([np.iinfo(np.uint64).max])
        self._rows = np.zeros(1, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            part.nbytes for part in (self._pieces, self._ids, self._hashes, self._rows)
        )

    def token_ids(
        self,
        pieces: pa.Array,
        offsets: np.ndarray,
        encode: Callable[[pa.Array], EncodedTexts],
    ) -> EncodedTexts:
        """Encode the texts that ``offsets`` delimits in ``pieces``, calling ``encode`` only for cache misses."""
        if self.nbytes > self._capacity_bytes:
            self._keep_first((len(self._rows) + 1) // 2)
        dict_array = pieces.cast(pa.binary()).dictionary_encode()
        rows = self._rows_of(dict_array.dictionary, encode)
        ids, piece_offsets = take_encoded(
            unpack_token_ids(self._ids.take(rows)), dict_array.indices.to_numpy()
        )
        return ids, piece_offsets[offsets]

    def _rows_of(
        self, unique_pieces: pa.Array, encode: Callable[[pa.Array], EncodedTexts]
    ) -> np.ndarray:
        """Look up each piece's cache row by hash, compare bytes to rule out collisions, and insert any misses."""
        data, offsets = flatten_binary_column(unique_pieces)
        hashes = Words(
            data, offsets[:-1], offsets[1:], np.arange(len(offsets)), offsets
        ).hashes()
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        rows = np.empty(len(order), np.int32)
        rows[order] = self._rows[positions]
        is_miss = pc.not_equal(self._pieces.take(rows), unique_pieces).to_numpy(
            zero_copy_only=False
        )[order]
        if len(misses := order[is_miss]):
            self._ids.extend(pack_token_ids(*encode(unique_pieces.take(misses))))
            self._pieces.extend(unique_pieces.take(misses))
            rows[misses] = len(self._rows) + np.arange(len(misses))
            self._hashes = np.insert(self._hashes, positions[is_miss], hashes[misses])
            self._rows = np.insert(self._rows, positions[is_miss], rows[misses])
        return rows

    def _keep_first(self, count: int) -> None:
        self._pieces.keep_first(count)
        self._ids.keep_first(count)
        keep_mask = self._rows < count
        self._hashes, self._rows = self._hashes[keep_mask], self._rows[keep_mask]


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each text's token ids into one binary value of little-endian 32-bit integers."""
    return to_binary_column(
        ids.astype(TOKEN_ID, copy=False), offsets * TOKEN_ID.itemsize
    ).cast(pa.binary())


def unpack_token_ids(column: pa.Array) -> EncodedTexts:
    """Unpack a column produced by ``pack_token_ids``, treating nulls as empty."""
    data, offsets = flatten_binary_column(column)
    return np.frombuffer(data, TOKEN_ID), offsets // TOKEN_ID.itemsize


def take_encoded(encoded: EncodedTexts, indices: np.ndarray) -> EncodedTexts:
    """Return the encoded texts at ``indices``, in that order."""
    ids, offsets = encoded
    lengths = np.diff(offsets).take(indices)
    return ids.take(concat_ranges(offsets.take(indices), lengths)), lengths_to_offsets(
        lengths
    )
