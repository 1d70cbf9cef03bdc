"""WARC read, write and recovery tests. All pages and archive corruption are synthetic."""

import gzip
import hashlib
import random
import tracemalloc
from itertools import accumulate

import pyarrow as pa
import pytest

from ledgerlens.llm.queries import warc_round_trip
from ledgerlens.llm.warc import (
    page_index,
    quarantine_log,
    read_archives,
    write_archives,
)
from ledgerlens.llm.warc_format import Gap, Record, build_gzip_record, salvage_records
from ledgerlens.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_sorted_rows, table


def make_pages_df(spark, rows, partitions=3):
    return table(
        spark,
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
        rows,
        partitions,
    )


def member(payload):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    return build_gzip_record(
        headers | {"WARC-Block-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}"},
        payload,
    )


def read_payloads_and_errors(content, **limits):
    entries = list(salvage_records(pa.BufferReader(content), **limits))
    byte_ranges = sorted({(entry.start, entry.end) for entry in entries})
    assert [0, *(end for _, end in byte_ranges)] == [
        *(start for start, _ in byte_ranges),
        len(content),
    ]
    return [
        entry.payload if isinstance(entry, Record) else entry.reason
        for entry in entries
    ]


def compute_expected_records(rows):
    payloads = sorted(
        (page_id, (html or "").encode())
        for page_id, _, html in rows
        if page_id is not None
    )
    first_id_by_payload = {
        payload: page_id
        for page_id, payload in reversed(payloads)
        if len(payload) >= 100
    }
    for page_id, payload in payloads:
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if first_id_by_payload.get(payload, page_id) < page_id
            else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref


@pytest.mark.parametrize(
    "damage, reason",
    [
        (lambda record: record.replace(b"Length: 6", b"Length: 4"), "wrong_length"),
        (
            lambda record: record.replace(b"Length: 6", b"Length: 99999"),
            "truncated_record",
        ),
        (lambda record: record.replace(b"Length: 6", b"Length: -6"), "bad_header"),
        (lambda record: record.replace(b"second", b"sekond"), "wrong_block_digest"),
        (lambda record: record[:25], "bad_header"),
        (lambda record: b"\0" * 8187, "no_version_line"),
        (lambda record: gzip.compress(record)[:-5] + b"\xff" * 5, "corrupt_member"),
    ],
)
def test_reports_corruption_and_recovers_later_records(damage, reason):
    first, second, third = (
        gzip.decompress(member(payload)) for payload in (b"first", b"second", b"third")
    )
    assert read_payloads_and_errors(first + damage(second) + third) == [
        b"first",
        reason,
        b"third",
    ]


def test_random_corruption_loses_only_affected_members():
    rng = random.Random(7)
    payloads = [rng.randbytes(rng.randint(1, 20_000)) for _ in range(12)]
    members = list(map(member, payloads))
    content = b"".join(members)
    offsets = list(accumulate(map(len, members), initial=0))
    for _ in range(100):
        start = rng.randrange(len(content))
        end = start + rng.randint(1, 9000)
        results = read_payloads_and_errors(
            content[:start] + rng.randbytes(rng.randint(0, 50)) + content[end:]
        )
        intact_payloads = {
            payload
            for payload, low, high in zip(payloads, offsets, offsets[1:])
            if high <= start or low >= end
        }
        assert (
            intact_payloads
            <= {result for result in results if isinstance(result, bytes)}
            <= set(payloads)
        )


def test_nested_records_whole_file_gzip_and_limits():
    inner = gzip.decompress(member(b"inner"))
    assert read_payloads_and_errors(gzip.decompress(member(inner))) == [inner]
    assert read_payloads_and_errors(gzip.compress(inner * 2)) == [b"inner", b"inner"]
    assert read_payloads_and_errors(
        member(bytes(5000)) + member(b"ok"), max_record_bytes=1000
    ) == ["oversized", b"ok"]
    assert list(salvage_records(pa.BufferReader(member(b"cut")[:30]))) == [
        Gap(0, 30, "truncated_member")
    ]
    assert read_payloads_and_errors(b"") == []


def test_multi_record_member_loses_only_the_corrupt_record(spark, tmp_path):
    first, second, third = (
        gzip.decompress(member(payload)) for payload in (b"first", b"second", b"third")
    )
    archive = gzip.compress(first + second.replace(b"second", b"sekond") + third)
    assert read_payloads_and_errors(archive + member(b"fourth")) == [
        b"first",
        "wrong_block_digest",
        b"third",
        b"fourth",
    ]
    assert read_payloads_and_errors(gzip.compress(b"") + member(b"ok")) == [
        "no_version_line",
        b"ok",
    ]
    (tmp_path / "whole.warc.gz").write_bytes(archive)
    quarantine_df = quarantine_log(read_archives(spark, str(tmp_path))).drop("file")
    assert collect_sorted_rows(quarantine_df, "*") == [
        (0, len(archive), "wrong_block_digest", len(first), len(second))
    ]


def test_recovers_complete_records_from_truncated_member():
    rng = random.Random(8)
    payloads = [rng.randbytes(3000).hex().encode() for _ in range(20)]
    archive = gzip.compress(
        b"".join(gzip.decompress(member(payload)) for payload in payloads)
    )
    assert read_payloads_and_errors(archive[: len(archive) * 21 // 40]) == [
        *payloads[:10],
        "truncated_record",
        "truncated_member",
    ]
    assert read_payloads_and_errors(archive[:-4]) == [*payloads, "truncated_member"]


def test_streams_large_corrupt_member_with_bounded_memory():
    record = gzip.decompress(member(random.Random(9).randbytes(1000) * 50))
    archive = gzip.compress(
        record * 600 + record.replace(b"WARC/", b"junk/") * 600 + record, 1
    )
    tracemalloc.start()
    entry_types = [
        type(entry)
        for entry in salvage_records(pa.BufferReader(archive), max_record_bytes=100_000)
    ]
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert entry_types == [*[Record] * 600, Gap, Record] and peak_bytes < 300 * len(
        record
    )


def test_edge_case_pages_round_trip(spark, tmp_path, no_broadcasts):
    htmls = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *["é" * 50, "a" * 99, "\r\n\r\nWARC/1.1\r\n" * 9] * 3,
    ]
    urls = [
        None,
        "",
        "http://example.com/a b\r\nContent-Length: 1",
        "http://example.com/ü",
    ]
    rows = [(100 - i, urls[i % 4], html) for i, html in enumerate(htmls)]
    rows += [rows[6], rows[14], (None, None, "no id")]
    archives_df = write_archives(
        make_pages_df(spark, rows), str(tmp_path / "with space"), archive_bytes=2000
    )
    entries_df = read_archives(spark, str(tmp_path / "with space"))
    assert collect_sorted_rows(page_index(entries_df).drop("url"), "*") == list(
        compute_expected_records(rows)
    )
    assert quarantine_log(entries_df).count() == 0 and archives_df.count() > 3


def test_corrupt_response_is_quarantined_and_its_revisit_is_unresolved(spark, tmp_path):
    write_archives(
        make_pages_df(
            spark, [(1, "u", "x" * 100), (2, "u", "x" * 100), (3, "u", "y")], 1
        ),
        str(tmp_path),
    )
    (archive_path,) = tmp_path.glob("*.warc.gz")
    archive_path.write_bytes(archive_path.read_bytes()[1:])
    entries_df = read_archives(spark, str(tmp_path))
    assert collect_sorted_rows(quarantine_log(entries_df), "offset", "damage") == [
        (0, "no_version_line")
    ]
    assert collect_sorted_rows(
        page_index(entries_df), "page_id", "payload_bytes", "refers_to"
    ) == [(2, None, None), (3, 1, None)]


def test_empty_table_round_trip(spark, tmp_path):
    write_archives(make_pages_df(spark, []), str(tmp_path))
    assert page_index(read_archives(spark, str(tmp_path))).count() == 0


def test_report_matches_brute_force(spark, data_dir):
    expected = list(
        compute_expected_records(read_table(spark, data_dir, "pages").collect())
    )
    assert (
        collect_sorted_rows(warc_round_trip(spark, data_dir).drop("url"), "*")
        == expected
    )
