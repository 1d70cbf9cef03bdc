"""Relative Lempel-Ziv parsing of a word sequence against a reference block."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence

_LITERAL = "\0"


class Reference:
    """A block of words indexed by its sorted suffixes, with each distinct word encoded as one character."""

    def __init__(self, words: Sequence[bytes]):
        self._letters = {
            word: chr(code_point)
            for code_point, word in enumerate(dict.fromkeys(words), 1)
        }
        encoded = self._spell(words)
        self._suffixes = sorted(encoded[start:] for start in range(len(encoded)))

    def factors(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the greedy parse as ``(start, end)`` factors, each the longest reference match at its start.

        Words missing from the reference are literals and fall between the factors.
        """
        return list(self._parse(self._spell(words)))

    def copied_spans(
        self, words: Sequence[bytes], min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield spans that together cover exactly the words in reference matches of at least ``min_words`` words.

        Long factors qualify directly. A greedy factor can also consume the start of a match that ends within
        the next factor, so each factor boundary is checked for matches that cross it.
        """
        encoded = self._spell(words)
        prev_start = 0
        prev_end = 0
        for start, end in self._parse(encoded):
            if end - start >= min_words:
                yield start, end
            if prev_end == start:
                for match_start in range(
                    max(prev_start + 1, start - min_words + 1),
                    min(start, end - min_words + 1),
                ):
                    if (
                        length := self._longest_copy(encoded[match_start:end])
                    ) >= min_words:
                        yield match_start, match_start + length
            prev_start, prev_end = start, end

    def _parse(self, encoded: str) -> Iterator[tuple[int, int]]:
        position = 0
        while position < len(encoded):
            if encoded[position] == _LITERAL:
                position += 1
                continue
            end = position + self._longest_copy(encoded[position:])
            yield position, end
            position = end

    def _longest_copy(self, encoded: str) -> int:
        """Return the longest common prefix length with any suffix. Only the two sorted neighbours need checking."""
        insertion_point = bisect_left(self._suffixes, encoded)
        max_length = 0
        for suffix in self._suffixes[max(insertion_point - 1, 0) : insertion_point + 1]:
            prefix_length = 0
            for char, suffix_char in zip(encoded, suffix):
                if char != suffix_char:
                    break
                prefix_length += 1
            max_length = max(max_length, prefix_length)
        return max_length

    def _spell(self, words: Sequence[bytes]) -> str:
        return "".join([self._letters.get(word, _LITERAL) for word in words])
