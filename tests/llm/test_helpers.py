import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlens.llm.batches import rebatch_by_text_size, rebatch_by_group
from ledgerlens.llm.components import connected_components, find_local_roots
from ledgerlens.llm.frames import select_texts
from ledgerlens.llm.parcels import PARCEL_SCHEMA, Route, pack, unpack
from ledgerlens.llm.words import ALPHANUMERIC, NOT_SPACE, split_words


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.none() | st.text("aB9é \t\n\x0b\x00-_🙂", max_size=90),
        min_size=1,
        max_size=6,
    )
)
def test_split_words_matches_regex_and_hashes_consistently(texts):
    for lookup_table, pattern in (
        (NOT_SPACE, r"[^ \t-\r]+"),
        (ALPHANUMERIC, "[0-9A-Za-z\x80-\U0010ffff]+"),
    ):
        words = split_words(pa.array([None, *texts], pa.string())[1:], lookup_table)
        expected = [re.findall(pattern, text or "") for text in texts]
        strings = [word.decode() for word in words.strings().to_pylist()]
        assert strings == sum(expected, []) and words.counts.tolist() == list(
            map(len, expected)
        )
        assert (
            len(set(zip(strings, words.hashes())))
            == len(set(strings))
            == len(set(words.hashes()))
        )


def test_word_hash_depends_on_every_byte():
    variants = [
        "a" * pos + "b" + "a" * (size - pos - 1)
        for size in (8, 9, 64, 65, 150)
        for pos in range(size)
    ]
    assert len(set(split_words(pa.array(variants), NOT_SPACE).hashes())) == len(
        variants
    )


def test_rebatching_preserves_all_rows():
    texts = ["x" * size for size in (5, 500, 1, 2, 3, 70, 70, 0)]
    batches = pa.table({"text": texts, "key": [1, 1, 1, 2, 3, 3, 3, 4]}).to_batches(2)
    assert [batch.num_rows for batch in rebatch_by_text_size(batches, 150)] == [
        1,
        1,
        4,
        2,
    ]
    group_sizes = [
        group_size
        for batch, bounds in rebatch_by_group(batches, ["key"])
        for group_size in np.diff(bounds)
    ]
    assert group_sizes == [3, 1, 3, 1]


def test_pack_unpack_round_trip_is_lossless():
    int64_info = np.iinfo(np.int64)
    columns = {
        "empty": np.zeros(0, np.int32),
        "steps": np.array([int64_info.min, -1, int64_info.max]),
        "signed": np.array([3, -2, 1], np.int16),
        "hashes": np.array([2**64 - 1, 5] * 20, np.uint64),
        "flags": np.array([True, False]),
        "floats": np.array([-0.5, np.inf], np.float32),
    }
    unpacked = unpack(pack(columns))
    assert list(unpacked) == list(columns)
    for name, values in columns.items():
        np.testing.assert_array_equal(unpacked[name], values, strict=True)


@pytest.mark.parametrize("fan_out", [3, 100])
def test_routing_preserves_record_order_with_or_without_relays(spark, fan_out):
    route = Route(20, fan_out)
    targets = np.random.default_rng(0).integers(0, 20, (9, 50))
    batches = [
        route.send(sender, sender_targets, {"serial": 50 * sender + np.arange(50)})
        for sender, sender_targets in enumerate(targets)
    ]
    assert max(batch.num_rows for batch in batches) <= fan_out

    def collect_serials(target, records):
        return pa.record_batch({"target": [target], "serials": [records["serial"]]})

    messages_df = spark.createDataFrame(pa.Table.from_batches(batches), PARCEL_SCHEMA)
    received = dict(
        route.deliver(
            messages_df, collect_serials, "target long, serials array<long>"
        ).collect()
    )
    assert received == {
        target: np.flatnonzero(targets.ravel() == target).tolist()
        for target in range(20)
    }


def test_connected_components_on_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [*zip(chain, chain[1:]), *((99, leaf) for leaf in range(50, 99)), (45, 45)]
    expected = {node: 0 for node in range(1, 40)} | {
        node: 50 for node in range(51, 100)
    }
    assert (
        dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long")
            ).collect()
        )
        == expected
    )
    assert find_local_roots(100, *np.array(edges).T).tolist() == [
        expected.get(node, node) for node in range(100)
    ]


def test_invalid_utf8_becomes_replacement_character(spark):
    # The invalid UTF-8 is synthetic test data.
    assert select_texts(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    ).collect() == [(1, "a\ufffdb")]
