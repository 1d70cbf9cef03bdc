"""Encoding documents with a ``tokenizer.json``, calling the tokenizer as little as its rules allow."""

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ledgerlens.llm.arrays import lengths_to_offsets
from ledgerlens.llm.vocabularies import TOKEN_ID, EncodedTexts, PieceCache, take_encoded
from ledgerlens.llm.words import NOT_SPACE, Words, split_words

_LETTERS = bytes(bytes([byte]).isalpha() for byte in range(256))
_WORDS_PER_CALL = 128
# No word holds white space, so a token for it parts the ids of words that are encoded in one call.
_WORD_SEPARATOR = "\n"


class DocumentEncoder:
    """Gives each text its ids and then ``end_id``: whole, or with ``by_word`` from a cache of its words."""

    def __init__(self, definition: str, end_id: int, by_word: bool):
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._cache = PieceCache() if by_word else None
        if by_word:
            self._tokenizer.add_special_tokens([_WORD_SEPARATOR])
            vocabulary = self._tokenizer.get_vocab()
            mark = getattr(self._tokenizer.model, "end_of_word_suffix", None)
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    number
                    for token, number in vocabulary.items()
                    if mark and token.endswith(mark)
                ]
            ] = True
            tails = "".join(
                filter(self._always_splits_off, string.punctuation)
            ).encode()
            self._starts_tail = bytes(byte in tails for byte in range(256))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all of them end to end."""
        if self._cache:
            words = self._without_tails(split_words(texts, NOT_SPACE))
            ids, bounds = self._cache.token_ids(
                words.strings(), words.bounds, self._encode_words
            )
        else:
            each = list(map(self._ids, texts.to_pylist()))
            ids = np.concatenate(each)
            bounds = lengths_to_offsets(list(map(len, each)))
        return np.diff(bounds) + 1, np.insert(ids, bounds[1:], self._end_id)

    def _always_splits_off(self, sign: str) -> bool:
        """Whether the tokenizer takes this sign after a letter just as it does after a space."""
        if any(
            sign in token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ):
            return False
        split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        joined, apart = (
            [piece for piece, _ in split(f"a{gap}{sign}s b{gap}{sign}")]
            for gap in ("", " ")
        )
        return joined == apart

    def _without_tails(self, words: Words) -> Words:
        """Make such signs start words of their own, so that a word is cached once whatever follows it."""
        letters, signs = (
            np.frombuffer(words.data.translate(table), bool)
            for table in (_LETTERS, self._starts_tail)
        )
        cuts = np.flatnonzero(letters[:-1] & signs[1:]) + 1
        starts, ends = (
            np.sort(np.concatenate((edges, cuts)), kind="stable")
            for edges in (words.starts, words.ends)
        )
        return Words(
            words.data,
            starts,
            ends,
            np.searchsorted(starts, words.byte_bounds),
            words.byte_bounds,
        )

    def _encode_words(self, words: pa.Array) -> EncodedTexts:
        words = words.cast(pa.string())
        order = np.argsort(
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False), kind="stable"
        )
        ordered = words.take(order).to_numpy(zero_copy_only=False).tolist()
        calls = (
            ordered[first : first + _WORDS_PER_CALL]
            for first in range(0, len(words), _WORDS_PER_CALL)
        )
        ids, lengths = map(np.concatenate, zip(*map(self._encode_together, calls)))
        return take_encoded((ids, lengths_to_offsets(lengths)), np.argsort(order))

    def _encode_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, and how many each has.

        A separator costs half as much again as a word. Words of letters need none if the vocabulary marks word ends
        and there is one mark for each.
        """
        if self._ends_word.any() and all(map(str.isalpha, words)):
            ids = self._ids(" ".join(words))
            if len(ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return ids, np.diff(ends, prepend=-1)
        ids = self._ids(_WORD_SEPARATOR.join([*words, ""]))
        separators = np.flatnonzero(ids == self._tokenizer.token_to_id(_WORD_SEPARATOR))
        return np.delete(ids, separators), np.diff(separators, prepend=-1) - 1

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            TOKEN_ID,
        )
