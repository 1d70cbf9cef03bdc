"""Shuffle records in compressed batches ("parcels"), for jobs where the overhead of a row per word would dominate.

Records are stored as columns of equal length. A sender partitions them into one parcel per address, Spark shuffles
the parcels, and a handler receives all records for one target, deserialised back into columns.
"""

import json
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData

from ledgerlens.llm.arrays import mix64, find_run_offsets
from ledgerlens.llm.batches import release_memory
from ledgerlens.session import shuffle_partitions

Columns = Mapping[str, np.ndarray]
PARCEL_SCHEMA = "address int, content binary"
FAN_OUT = 1024


@dataclass(frozen=True)
class Route:
    """Routes records to targets numbered from 0 to ``targets - 1``.

    Each task emits at most ``fan_out`` parcels; otherwise they would shrink to single records as the corpus grows.
    With more targets than that, the shuffle runs in multiple stages, where each intermediate relay serves a range
    of targets for a subset of the senders.
    """

    targets: int
    fan_out: int = FAN_OUT

    def target_of(self, hashes: np.ndarray) -> np.ndarray:
        """Range-partition hashes by their high bits, so that ascending hashes map to ascending targets."""
        return (
            (hashes >> np.uint64(32)) * np.uint64(self.targets) >> np.uint64(32)
        ).astype(np.int32)

    def send(
        self, sender: int, targets: np.ndarray, records: Columns
    ) -> pa.RecordBatch:
        """Serialise records into ``PARCEL_SCHEMA`` rows that route each record to its target."""
        salt = int(mix64(np.array([sender]))[0])
        return _split_into_parcels(
            {**records, "target": targets, "sender": np.full(len(targets), sender)},
            salt,
            self._spans()[0],
        )

    def deliver(
        self,
        parcels: DataFrame,
        handler: Callable[[int, Columns], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle parcels and call ``handler(target, records)``, with records sorted by ``sender``, then send order."""

        def make_relay(span: int) -> Callable:
            return lambda group: pa.table(
                _split_into_parcels(
                    _unpack_parcels(group), group["address"][0].as_py(), span
                )
            )

        def apply_handler(group):
            return pa.table(
                handler(group["address"][0].as_py(), _unpack_parcels(group))
            )

        for span in self._spans()[1:]:
            parcels = _group_by_address(parcels).applyInArrow(
                make_relay(span), PARCEL_SCHEMA
            )
        return _group_by_address(parcels).applyInArrow(apply_handler, schema)

    def _spans(self) -> list[int]:
        """Return the number of targets that one address covers at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.targets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def pack(columns: Columns) -> bytes:
    """Compress named arrays of any length by byte plane, dictionary-encoding hash columns with many duplicates."""
    header, planes = [], []
    compressor = zstandard.ZstdCompressor(level=1)
    for name, is_codes, values in _dictionary_encode(columns):
        use_delta_encoding = (
            values.dtype.kind in "iu"
            and len(values)
            and np.all(values[1:] >= values[:-1])
        )
        encoded = (
            np.diff(values, prepend=values[:1])
            if use_delta_encoding
            else np.ascontiguousarray(values)
        )
        byte_width = (
            int(np.bitwise_or.reduce(encoded.view(f"<u{values.itemsize}"))).bit_length()
            + 7
        ) // 8
        column_planes = [
            compressor.compress(encoded.view(np.uint8)[byte :: values.itemsize].copy())
            for byte in range(byte_width)
        ]
        delta_base = int(values[0]) if use_delta_encoding else None
        header.append(
            (
                name,
                is_codes,
                values.dtype.str,
                len(values),
                delta_base,
                [len(plane) for plane in column_planes],
            )
        )
        planes += column_planes
    return b"".join([json.dumps(header).encode(), b"\n", *planes])


def unpack(packed: bytes) -> dict[str, np.ndarray]:
    """Deserialise the output of ``pack`` into named arrays."""
    offset = packed.index(b"\n") + 1
    columns = {}
    decompressor = zstandard.ZstdDecompressor()
    for name, is_codes, dtype, length, delta_base, plane_sizes in json.loads(
        packed[:offset]
    ):
        values = np.zeros(length, dtype)
        for byte, size in enumerate(plane_sizes):
            plane = decompressor.decompress(packed[offset : offset + size])
            values.view(np.uint8)[byte :: values.itemsize] = np.frombuffer(
                plane, np.uint8
            )
            offset += size
        if delta_base is not None:
            values[0] = delta_base
            np.cumsum(values, dtype=dtype, out=values)
        columns[name] = columns[name][values] if is_codes else values
    return columns


def _dictionary_encode(columns: Columns) -> Iterator[tuple[str, bool, np.ndarray]]:
    for name, values in columns.items():
        if values.dtype == np.uint64 and len(
            find_run_offsets(np.sort(values))
        ) < 0.75 * len(values):
            dictionary, codes = np.unique(values, return_inverse=True)
            yield from ((name, False, dictionary), (name, True, codes.astype(np.int32)))
        else:
            yield name, False, values


def _group_by_address(parcels: DataFrame) -> GroupedData:
    """Group parcels by address, assigning addresses to partitions round-robin. Hashing so few keys would cause skew."""
    return parcels.repartitionById(
        shuffle_partitions(parcels.sparkSession), "address"
    ).groupBy("address")


def _split_into_parcels(records: Columns, salt: int, span: int) -> pa.RecordBatch:
    range_ids = records["target"] // span
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(range_ids[order])
    indices_by_parcel = (order[start:end] for start, end in zip(offsets, offsets[1:]))
    payloads = [
        pack({name: column[indices] for name, column in records.items()})
        for indices in indices_by_parcel
    ]
    addresses = range_ids[order[offsets[:-1]]].astype(np.int32) * span + salt % span
    return pa.record_batch(
        {"address": addresses, "content": pa.array(payloads, pa.binary())}
    )


def _unpack_parcels(parcels: pa.Table) -> Columns:
    release_memory()
    parts = sorted(
        (unpack(payload.as_py()) for payload in parcels["content"]),
        key=lambda part: part["sender"][0],
    )
    records = {
        name: np.concatenate([part.pop(name) for part in parts])
        for name in list(parts[0])
    }
    if np.any(records["sender"][1:] < records["sender"][:-1]):
        order = np.argsort(records["sender"], kind="stable")
        records = {name: column[order] for name, column in records.items()}
    return records
