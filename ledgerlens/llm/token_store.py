"""Storage for a tokenised corpus as wavelet-matrix files, sorted by ascending ``doc_id``.

A store is a directory of shard files plus a Parquet ``manifest`` recording each shard's offset in the token stream.
The manifest is committed last, so a store without one is incomplete. The shard file format is::

    "WMTX0001", documents (u64), tokens (u64), then sections, each as its size (u64) and a Zstandard frame:
    the doc_ids (i64 each), their token counts (i64 each), and the bit-planes, most significant first.

Numbers are little-endian. Frames include checksums, so a corrupt file fails to load.
"""

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgerlens.llm.arrays import lengths_to_offsets
from ledgerlens.llm.batches import TEXT_BATCH_BYTES, rebatch_by_text_size
from ledgerlens.llm.document_encoder import DocumentEncoder
from ledgerlens.llm.frames import store, select_texts
from ledgerlens.llm.shared_files import create_output_dir, read_file, write_file
from ledgerlens.llm.vocabularies import once_per_worker, pack_token_ids
from ledgerlens.llm.wavelet import BitPlane, WaveletMatrix
from ledgerlens.session import shuffle_partitions
from ledgerlens.sources import files

SHARD_TOKENS = 2 << 20
_MAGIC = b"WMTX0001"
_HEADER_FORMAT = "<8sQQ"


@dataclass(frozen=True)
class Shard:
    """A group of complete documents: their ids, token counts and concatenated tokens."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    tokens: WaveletMatrix

    def to_bytes(self) -> bytes:
        sections = [
            column.astype("<i8").tobytes() for column in (self.doc_ids, self.lengths)
        ]
        sections += [plane.packed for plane in self.tokens.planes]
        frames = map(
            zstandard.ZstdCompressor(level=1, write_checksum=True).compress, sections
        )
        header = struct.pack(
            _HEADER_FORMAT, _MAGIC, len(self.doc_ids), len(self.tokens)
        )
        return header + b"".join(
            struct.pack("<Q", len(frame)) + frame for frame in frames
        )

    @classmethod
    def from_bytes(cls, content: bytes) -> "Shard":
        magic, _, n_tokens = struct.unpack_from(_HEADER_FORMAT, content)
        if magic != _MAGIC:
            raise ValueError("Not a token shard")
        offset = struct.calcsize(_HEADER_FORMAT)
        sections = []
        while offset < len(content):
            (size,) = struct.unpack_from("<Q", content, offset)
            sections.append(
                zstandard.decompress(content[offset + 8 : offset + 8 + size])
            )
            offset += 8 + size
        doc_ids, lengths = (np.frombuffer(section, "<i8") for section in sections[:2])
        return cls(
            doc_ids,
            lengths,
            WaveletMatrix([BitPlane(plane, n_tokens) for plane in sections[2:]]),
        )


class TokenStore:
    """Query interface for an existing token store. Each task loads its shards one at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = files.qualified_uri(spark, path)
        self.manifest = spark.read.parquet(f"{path}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, stream offset ``start``, ``n_tokens``, and ``token_ids`` packed as 32-bit integers."""

        def read_documents(shard: Shard, entry: dict) -> dict:
            offsets = lengths_to_offsets(shard.lengths)
            return {
                "doc_id": shard.doc_ids,
                "start": entry["start"] + offsets[:-1],
                "n_tokens": shard.lengths,
                "token_ids": pack_token_ids(shard.tokens.values(), offsets),
            }

        return self._each_shard(
            self.manifest,
            read_documents,
            "doc_id long, start long, n_tokens long, token_ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``(position, token_id)`` for a half-open range of the stream, reading only overlapping shards."""

        def read_range(shard: Shard, entry: dict) -> dict:
            positions = np.arange(
                max(start, entry["start"]), min(end, entry["start"] + entry["n_tokens"])
            )
            return {
                "position": positions,
                "token_id": shard.tokens.access(positions - entry["start"]),
            }

        overlapping = self.manifest.filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return self._each_shard(overlapping, read_range, "position long, token_id long")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``(token_id, occurrences)`` for each of the given token ids."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: Shard, _: dict) -> dict:
            token_counts = [shard.tokens.count(token_id) for token_id in unique_ids]
            return {
                "token_id": np.array(unique_ids, np.int64),
                "occurrences": np.array(token_counts, np.int64),
            }

        shard_counts = self._each_shard(
            self.manifest, count_tokens, "token_id long, occurrences long"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_id: int) -> DataFrame:
        """Return the ``doc_id``, document ``offset`` and stream ``position`` of each occurrence of a token id."""

        def find_occurrences(shard: Shard, entry: dict) -> dict:
            hits = shard.tokens.occurrences(token_id)
            offsets = lengths_to_offsets(shard.lengths)
            rows = np.searchsorted(offsets, hits, "right") - 1
            return {
                "doc_id": shard.doc_ids[rows],
                "offset": hits - offsets[rows],
                "position": entry["start"] + hits,
            }

        return self._each_shard(
            self.manifest, find_occurrences, "doc_id long, offset long, position long"
        )

    def _each_shard(
        self, entries: DataFrame, read_fn: Callable[[Shard, dict], dict], schema: str
    ) -> DataFrame:
        store_dir = self._folder

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                yield pa.record_batch(
                    read_fn(
                        Shard.from_bytes(read_file(f"{store_dir}/{entry['file']}")),
                        entry,
                    )
                )

        return entries.repartition(
            shuffle_partitions(entries.sparkSession), "file"
        ).mapInArrow(scan_shards, schema)


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenStore:
    """Tokenise each document, append ``end_id``, and write shards of about ``shard_tokens`` to a new directory.

    ``tokenizer_file`` is a ``tokenizer.json``. With ``by_word`` each distinct word is tokenised once per worker,
    which is much faster and gives the same ids for a tokenizer that splits on whitespace and discards it.

    Null or empty text is stored as just ``end_id``. Long texts are never split or truncated, so a shard may exceed
    the target size. Rows with duplicate ids are all stored, ordered by text. Rows with a null id are dropped, and
    other columns are ignored.
    """
    spark = documents.sparkSession
    output_dir = create_output_dir(spark, path)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = once_per_worker(
        spark, lambda: DocumentEncoder(tokenizer_json, end_id, by_word)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, shard in enumerate(
            _build_shards(batches, get_encoder(), shard_tokens)
        ):
            name = f"shard-{partition_id:06d}-{shard_index:05d}.wm"
            write_file(f"{output_dir}/{name}", shard.to_bytes())
            entry = {
                "part": partition_id,
                "file": name,
                "n_documents": len(shard.doc_ids),
                "n_tokens": len(shard.tokens),
            }
            yield pa.RecordBatch.from_pylist([entry])

    sorted_texts = (
        select_texts(documents)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    entries = store(
        sorted_texts.mapInArrow(
            write_partition, "part long, file string, n_documents long, n_tokens long"
        )
    )
    _with_start_offsets(entries).write.parquet(f"{path}/manifest")
    return TokenStore(spark, path)


def _build_shards(
    batches: Iterator[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[Shard]:
    def build_shard(chunks: list[tuple[np.ndarray, ...]]) -> Shard:
        doc_ids, lengths, token_ids = map(np.concatenate, zip(*chunks))
        return Shard(doc_ids, lengths, WaveletMatrix.of(token_ids))

    buffer = []
    for batch in rebatch_by_text_size(batches, min(shard_tokens, TEXT_BATCH_BYTES)):
        buffer.append((batch["doc_id"].to_numpy(), *encoder.encode(batch["text"])))
        if sum(len(token_ids) for _, _, token_ids in buffer) >= shard_tokens:
            yield build_shard(buffer)
            buffer = []
    if buffer:
        yield build_shard(buffer)


def _with_start_offsets(shards: DataFrame) -> DataFrame:
    """Add stream offsets with a two-level prefix sum, so the only unpartitioned window has one row per write task."""

    def sum_preceding_tokens(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - col("n_tokens")

    partitions = shards.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    partitions = partitions.select(
        "part", sum_preceding_tokens(Window.orderBy("part")).alias("part_start")
    )
    start = col("part_start") + sum_preceding_tokens(
        Window.partitionBy("part").orderBy("file")
    )
    return shards.join(partitions, "part").select(
        "file", start.alias("start"), "n_documents", "n_tokens"
    )
