"""Column expressions for an edit-distance join, using only built-in functions. Distances are in characters."""

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    bit_count,
    bitwise_not,
    call_function,
    floor,
    get,
    getbit,
    least,
    lit,
    log2,
    overlay,
    reverse,
    sequence,
    shiftright,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

# The band (2 * max_edits + 1 bits) plus a carry bit must fit in a positive 32-bit integer.
MAX_EDITS = 14


def segment_keys(line: Column, length: Column, max_edits: int, scope: Column) -> Column:
    """Return the index keys of a line's ``max_edits + 1`` segments, followed by its probe keys.

    With at most ``max_edits`` edits, at least one segment is unchanged. A key hashes a line length, a segment index
    and the segment's text, and only matches within the same ``scope``. A line probes every length up to ``max_edits``
    shorter, at the shifts allowed by the edits on either side of the segment (the multi-match-aware selection of
    Li et al., "Pass-Join").
    """
    return array_distinct(
        array(*(key for key, _, _ in _segments(line, length, max_edits, scope)))
    )


def segment_remainders(
    line: Column, key: Column, max_edits: int, scope: Column
) -> Column:
    """Return the distinct strings left by removing each segment that produced ``key`` in ``segment_keys``."""
    segments = [
        struct(*segment)
        for segment in _segments(line, F.length(line), max_edits, scope)
    ]
    matching = F.filter(array(*segments), lambda segment: segment.key == key)
    return array_distinct(
        transform(
            matching,
            lambda segment: overlay(line, lit(""), segment.start, segment.size),
        )
    )


def common_prefix_length(texts: Column) -> Column:
    """Aggregate texts to the length of their common prefix. Only the minimum and maximum need to be compared."""
    char_matches = zip_with(
        split(F.min(texts), ""),
        split(F.max(texts), ""),
        lambda left, right: left.eqNullSafe(right),
    )
    return least(
        array_position(array_append(char_matches, False), False) - 1,
        F.length(F.min(texts)),
    )


def bigram_sketch(line: Column) -> Column:
    """Return a 64-bit sketch in which each character bigram flips one bit. An edit changes at most four bigrams."""

    def bigram_masks(characters: Column) -> Column:
        return transform(
            characters,
            lambda character, i: call_function(
                "shiftleft",
                lit(1).cast("long"),
                F.hash(get(characters, i - 1), character).bitwiseAND(63),
            ),
        )

    return aggregate(
        _bind_once(split(line, ""), bigram_masks),
        lit(0).cast("long"),
        lambda acc, mask: acc.bitwiseXOR(mask),
    )


def passes_sketch_filter(left: Column, right: Column, max_edits: int) -> Column:
    """Compare two ``bigram_sketch`` values, returning false only if the lines are more than ``max_edits`` apart."""
    return bit_count(left.bitwiseXOR(right)) <= 4 * max_edits


def banded_distance(pattern: Column, text: Column, max_edits: int) -> Column:
    """Return the edit distance of two non-empty strings if at most ``max_edits``, or else a value above that limit.

    The common prefix and suffix contain no edits, so they are stripped and only the remainder is aligned.
    """
    trimmed = _strip_prefix_and_reverse(
        _strip_prefix_and_reverse(struct(pattern.alias("pattern"), text.alias("text")))
    )
    return _bind_once(
        trimmed, lambda pair: _bit_parallel_distance(pair.pattern, pair.text, max_edits)
    )


def _strip_prefix_and_reverse(strings: Column) -> Column:
    """Strip the common prefix of two strings, found by binary search, and reverse them. Both stay non-empty."""

    def transform_pair(pair: Column) -> Column:
        min_length = least(F.length(pair.pattern), F.length(pair.text))

        def extend_prefix(prefix_length: Column, exponent: Column) -> Column:
            candidate_length = prefix_length + call_function(
                "shiftleft", lit(1), exponent
            )
            can_extend = (candidate_length < min_length) & pair.text.startswith(
                F.left(pair.pattern, candidate_length)
            )
            return when(can_extend, candidate_length).otherwise(prefix_length)

        def strip_and_reverse(prefix_length: Column) -> Column:
            return struct(
                *(
                    reverse(substr(pair[name], prefix_length + 1)).alias(name)
                    for name in ("pattern", "text")
                )
            )

        return _bind_once(
            aggregate(
                sequence(log2(min_length).cast("int"), lit(0)), lit(0), extend_prefix
            ),
            strip_and_reverse,
        )

    return _bind_once(strings, transform_pair)


def _bit_parallel_distance(pattern: Column, text: Column, max_edits: int) -> Column:
    """Compute the banded edit distance using Hyyrö's diagonal variant of Myers' algorithm.

    Bit ``b`` of column ``j`` represents row ``j - max_edits + b`` of the distance matrix; ``up`` and ``down`` mark the
    cells that are one more or one less than the cell above. The distance is tracked along the diagonal that ends in
    the last cell.
    """
    band_mask = (1 << 2 * max_edits + 1) - 1
    low_mask = (1 << max_edits) - 1
    length_diff = F.length(pattern) - F.length(text)

    def match_masks(characters: Column) -> Column:
        def build_mask(character: Column, column: Column) -> Column:
            band_chars = [
                get(characters, column + (bit - max_edits))
                for bit in range(2 * max_edits + 1)
            ]
            return _bitwise_or_all(
                *(
                    when(band_char == character, 1 << bit).otherwise(0)
                    for bit, band_char in enumerate(band_chars)
                )
            )

        return transform(split(text, ""), build_mask)

    def make_state(
        up: Column, down: Column, distance: Column, diagonal: Column
    ) -> Column:
        return struct(
            up.alias("up"),
            down.alias("down"),
            distance.alias("distance"),
            diagonal.alias("diagonal"),
        )

    def step(state: Column, match_mask: Column) -> Column:
        def advance(diagonal_zero: Column) -> Column:
            horizontal_positive = _bitwise_or_all(
                state.down, bitwise_not(_bitwise_or_all(diagonal_zero, state.up))
            )
            shifted = shiftright(diagonal_zero, 1)
            up = _bitwise_or_all(
                diagonal_zero.bitwiseAND(state.up),
                bitwise_not(_bitwise_or_all(shifted, horizontal_positive)),
            )
            distance = state.distance + 1 - getbit(diagonal_zero, state.diagonal)
            return make_state(
                up.bitwiseAND(band_mask),
                shifted.bitwiseAND(horizontal_positive),
                distance,
                state.diagonal,
            )

        carry_bits = (match_mask.bitwiseAND(state.up) + state.up).bitwiseXOR(state.up)
        return _bind_once(
            _bitwise_or_all(carry_bits, match_mask, state.down).bitwiseAND(band_mask),
            advance,
        )

    initial_state = make_state(
        lit(band_mask - low_mask),
        lit(low_mask),
        F.abs(length_diff),
        length_diff + max_edits,
    )
    distance = aggregate(
        _bind_once(split(pattern, ""), match_masks),
        initial_state,
        step,
        lambda state: state.distance,
    )
    return when(F.abs(length_diff) <= max_edits, distance).otherwise(max_edits + 1)


def _segments(
    line: Column, length: Column, max_edits: int, scope: Column
) -> Iterator[tuple[Column, Column, Column]]:
    index_segments = [(0, segment, 0) for segment in range(max_edits + 1)]
    probe_segments = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    for length_diff, segment, shift in dict.fromkeys(index_segments + probe_segments):
        probe_length = length - length_diff
        low, high = (
            floor(probe_length * (i / (max_edits + 1))) for i in (segment, segment + 1)
        )
        start, size = low + shift + 1, high - low
        key = xxhash64(scope, probe_length, lit(segment), substring(line, start, size))
        yield key.alias("key"), start.alias("start"), size.alias("size")


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Catalyst skips subexpression elimination inside lambdas."""
    return get(transform(array(value), func), 0)


def _bitwise_or_all(*masks: Column) -> Column:
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)
