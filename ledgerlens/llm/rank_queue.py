"""Byte-pair merging using a hierarchical-bitmap priority queue of merge ranks.

Rescanning a pre-token for its best pair after every merge takes time quadratic in its length. Instead, the parts
form a linked list and mergeable pairs are queued in one bucket per rank, so the cost of a merge is roughly
independent of the pre-token's length.
"""

from collections.abc import Iterator, Mapping
from heapq import heappop, heappush

_WORD_BITS = 256


class RankQueue:
    """Bucket queue of positions by rank. A bitmap marks non-empty buckets, and a summary marks its non-zero words."""

    def __init__(self, n_ranks: int):
        self._buckets: list[list[int]] = [[] for _ in range(n_ranks)]
        self._words = [0] * (n_ranks // _WORD_BITS + 1)
        self._summary = 0
        self._bit = [1 << shift for shift in range(max(_WORD_BITS, len(self._words)))]

    def push(self, rank: int, position: int) -> None:
        heappush(self._buckets[rank], position)
        word_index = rank // _WORD_BITS
        self._words[word_index] |= self._bit[rank % _WORD_BITS]
        self._summary |= self._bit[word_index]

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop the smallest ``(rank, position)`` until empty, including entries pushed during iteration."""
        buckets, words = self._buckets, self._words
        while summary := self._summary:
            word_bit = summary & -summary
            word_index = word_bit.bit_length() - 1
            bits = words[word_index]
            rank_bit = bits & -bits
            rank = word_index * _WORD_BITS + rank_bit.bit_length() - 1
            bucket = buckets[rank]
            position = heappop(bucket)
            if not bucket:
                words[word_index] = bits ^ rank_bit
                if bits == rank_bit:
                    self._summary = summary ^ word_bit
            yield rank, position


def merge_pairs(
    piece: bytes, ranks: Mapping[bytes, int], queue: RankQueue
) -> list[int]:
    """Encode a non-empty pre-token as token ids. ``queue`` must start empty and is left empty, so it can be reused."""
    get_rank = ranks.get
    push = queue.push
    size = len(piece)
    if (piece_rank := get_rank(piece)) is not None:
        return [piece_rank]
    # Parts are indexed by start offset. ``pair_ranks`` holds the rank of merging each with the next part, or None.
    next_start = list(range(1, size + 1))
    prev_start = list(range(-1, size))
    pair_ranks: list[int | None] = [None] * size
    for start in range(size - 1):
        if (rank := get_rank(piece[start : start + 2])) is not None:
            pair_ranks[start] = rank
            push(rank, start)

    for rank, start in queue.drain():
        if pair_ranks[start] != rank:
            continue
        right = next_start[start]
        end = next_start[start] = next_start[right]
        prev_start[end], pair_ranks[right] = start, None
        rank = pair_ranks[start] = (
            get_rank(piece[start : next_start[end]]) if end < size else None
        )
        if rank is not None:
            push(rank, start)
        if start:
            left = prev_start[start]
            rank = pair_ranks[left] = get_rank(piece[left:end])
            if rank is not None:
                push(rank, left)

    tokens, start = [], 0
    while start < size:
        tokens.append(ranks[piece[start : next_start[start]]])
        start = next_start[start]
    return tokens
