"""Vectorized word tokenization and hashing for batches of texts, without a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ledgerlens.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_column,
    flatten_binary_column,
    mix64,
    concat_ranges,
)

# ``bytes.translate`` tables that flag UTF-8 word bytes. All non-ASCII characters count as word characters.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has the words from ``bounds[t]`` to ``bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    byte_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as a binary column."""
        offsets = np.append(np.column_stack((self.starts, self.ends)), len(self.data))
        return to_binary_column(self.data, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing eight bytes at a time."""
        lengths = self.ends - self.starts
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        hashes = mix64(
            (blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ blocks[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            pending = pending[remaining > 8]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each ``width``-word n-gram within a text, and the n-gram count per text."""
        ngram_counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], ngram_counts), ngram_counts

    def without(self, text_idx: int, spans: list[tuple[int, int]]) -> bytes:
        """Return a text with the given sorted, disjoint word spans removed and all other bytes preserved."""
        first_word = self.bounds[text_idx]
        offset = self.byte_bounds[text_idx]
        segments = []
        for start, end in spans:
            segments.append(self.data[offset : self.starts[first_word + start]])
            offset = self.ends[first_word + end - 1]
        return b"".join(
            [*segments, self.data[offset : self.byte_bounds[text_idx + 1] - 1]]
        )

    def lowered(self) -> "Words":
        """Return a copy with ASCII letters lowercased."""
        return Words(
            self.data.lower(), self.starts, self.ends, self.bounds, self.byte_bounds
        )


def split_words(texts: pa.Array, word_bytes: bytes) -> Words:
    """Tokenize each text into maximal runs of the bytes flagged in ``word_bytes``. Null texts yield no words."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    padded = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(b""), empty, space
    )
    data, byte_bounds = flatten_binary_column(padded)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data.translate(word_bytes), bool), prepend=False)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, starts, ends, np.searchsorted(starts, byte_bounds), byte_bounds)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each sliding window of ``width`` word hashes into an n-gram hash."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)
