"""Tables built from small, named increments, for incremental and streaming jobs.

Each batch writes only its own rows. Compaction is size-tiered, so a row is rewritten a logarithmic number of times.
A large history is hash-partitioned by key, so a lookup reads only the partitions containing the batch's keys, and
the keys are broadcast to avoid shuffling the history. Large batches touch every partition, so after the initial
load they are left unpartitioned until a batch arrives that would benefit from partition pruning.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from ledgerlens.functions.columns import create_local_dataframe
from ledgerlens.sources import files
from ledgerlens.sources.outputs import VersionedOutput, Version

COMPACTION_THRESHOLD = 8
BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 1 << 16
BROADCAST_KEYS = 4_000_000
# A compacted version's label encodes the oldest version it replaces and its bucket count.
_COMPACTED_NAME_PATTERN = re.compile(r"_merged-(\d+)-(\d+)")
_BUCKET = "key_bucket"


class IncrementalTable:
    """A table defined by applying ``fold`` to all committed increments. It starts empty, with the given ``schema``.

    ``fold`` is the merge function, such as a sum or the latest row per key. It must combine only rows with equal
    ``keys``, leave a single increment unchanged, and give the same result on partially merged input. Without it, the
    table is an append-only log.

    Partitioning only benefits ``matching``. Pass ``partitioned=False`` to skip it for tables always read in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str = "",
        keys: Sequence[str] = (),
        fold: Callable[[DataFrame], DataFrame] | None = None,
        merge_from: int = COMPACTION_THRESHOLD,
        partitioned: bool = True,
    ):
        self._spark = spark
        self._output = VersionedOutput(spark, root)
        self._schema = schema
        self._keys = list(keys)
        self._fold = fold
        self._merge_from = merge_from
        self._partitioned = partitioned and bool(keys)

    def names(self) -> set[str]:
        """Return the names of all committed increments."""
        return {
            version.label
            for version in self._output.versions
            if not _COMPACTED_NAME_PATTERN.fullmatch(version.label)
        }

    def has(self, name: str) -> bool:
        return self._output.find(name) is not None

    def increment(self, name: str) -> DataFrame:
        """Return the rows committed under ``name``."""
        return self._output.find(name).read_table("rows")

    def add(self, name: str, df: DataFrame) -> None:
        """Atomically commit ``df`` as an increment. This is a no-op if ``name`` is already committed."""
        if not self.has(name):
            self._publish(name, df)
            self._merge_newest()

    def unfolded(self) -> DataFrame:
        """Return the active increments as stored, without applying ``fold``."""
        return self._scan(self._live())

    def matching(self, keys_df: DataFrame, exact: bool = True) -> DataFrame:
        """Return all stored rows for the keys in ``keys_df``, without applying ``fold``.

        On a hash collision, all rows of the colliding key may be included too.

        Callers that filter out other keys later can pass ``exact=False``. If there are too many keys to broadcast,
        the result may then include any other rows, which avoids shuffling and sorting the history.
        """
        active_versions = self._live()
        bucket_ids = None
        if (num_buckets := max(map(_buckets, active_versions), default=1)) > 1:
            bucket_ids = [
                bucket
                for (bucket,) in keys_df.select(self._bucket(num_buckets))
                .distinct()
                .collect()
            ]
        if not exact and keys_df.count() > BROADCAST_KEYS:
            return self._scan(active_versions, bucket_ids)
        return self._join(
            self._scan(active_versions, bucket_ids), self._hashes(keys_df), "left_semi"
        )

    def read(self) -> DataFrame:
        """Return the current rows. If the oldest increment holds most of the data, its unchanged keys skip ``fold``."""
        active_versions = self._live()
        if not self._fold or len(active_versions) < 2:
            return self._scan(active_versions)
        if self._bytes(active_versions[0]) <= sum(
            map(self._bytes, active_versions[1:])
        ):
            return self._fold(self._scan(active_versions))
        base_df = self._scan(active_versions[:1])
        updates_df = self._scan(active_versions[1:])
        updated_hashes_df = self._hashes(updates_df)
        merged_df = self._fold(
            self._join(base_df, updated_hashes_df, "left_semi").unionByName(updates_df)
        )
        return self._join(base_df, updated_hashes_df, "left_anti").unionByName(
            merged_df
        )

    def _merge_newest(self) -> None:
        """Compact the newest increments when enough are of similar size, or when large ones need partitioning."""
        active_versions = self._live()
        sizes = [self._bytes(version) for version in active_versions]
        # Rewrite an increment only once newer ones total at least its size, so each rewrite at least doubles it.
        start = next(
            (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
            len(active_versions),
        )
        if len(active_versions) - start < self._merge_from:
            start = self._first_to_partition(active_versions, sizes)
            if start is None:
                return
        df = self._scan(active_versions[start:])
        if self._fold and len(active_versions) - start > 1:
            df = self._fold(df)
        num_buckets = self._buckets_for(sum(sizes[start:]))
        if num_buckets > 1:
            # Each task writes to one bucket. With few buckets, split each across several tasks to use all cores.
            num_tasks = num_buckets * -(
                -self._spark.sparkContext.defaultParallelism // num_buckets
            )
            df = df.repartitionById(num_tasks, self._bucket(num_tasks).cast("int"))
            df = df.withColumn(_BUCKET, self._bucket(num_buckets)).sortWithinPartitions(
                _BUCKET, *self._keys
            )
        self._publish(
            f"_merged-{active_versions[start].number}-{num_buckets}",
            df,
            [_BUCKET] if num_buckets > 1 else [],
        )

    def _first_to_partition(
        self, versions: Sequence[Version], sizes: Sequence[int]
    ) -> int | None:
        """Return the index of the oldest large, unpartitioned increment.

        Return ``None`` if there is none, or if batches like the latest would not benefit from partition pruning.
        """
        candidate_indices = [
            i
            for i, size in enumerate(sizes)
            if _buckets(versions[i]) == 1 and self._buckets_for(size) > 1
        ]
        if not candidate_indices:
            return None
        if len(versions) == 1:
            return 0
        if candidate_indices[-1] == len(versions) - 1:
            return None
        num_buckets = self._buckets_for(sum(sizes[candidate_indices[0] :]))
        num_affected_buckets = (
            self._scan(versions[-1:])
            .select(self._bucket(num_buckets))
            .distinct()
            .count()
        )
        return (
            candidate_indices[0]
            if 0 < num_affected_buckets <= num_buckets // 2
            else None
        )

    def _buckets_for(self, size: int) -> int:
        target_buckets = (
            min(MAX_BUCKETS, size // BUCKET_BYTES) if self._partitioned else 1
        )
        return 1 << max(target_buckets.bit_length() - 1, 0)

    def _live(self) -> list[Version]:
        """Return the increments not superseded by compaction, oldest first."""
        active_versions = []
        for version in self._output.versions:
            if match := _COMPACTED_NAME_PATTERN.fullmatch(version.label):
                active_versions = [
                    older for older in active_versions if older.number < int(match[1])
                ]
            active_versions.append(version)
        return active_versions

    def _scan(
        self, versions: Sequence[Version], bucket_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given increments, pruning partitioned ones to ``bucket_ids`` if provided."""
        if not versions:
            return create_local_dataframe(self._spark, [], self._schema)
        paths = []
        for version in versions:
            if (num_buckets := _buckets(version)) == 1:
                paths.append(version.path("rows"))
                continue
            partition_dirs = {
                f"{_BUCKET}={bucket % num_buckets}"
                for bucket in (range(num_buckets) if bucket_ids is None else bucket_ids)
            }
            existing_names = files.list_names(self._spark, version.path("rows"))
            paths += [
                version.path(f"rows/{name}")
                for name in existing_names
                if name in partition_dirs
            ]
        reader = self._spark.read.schema(versions[-1].schema("rows")).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*paths).drop(_BUCKET)

    def _hashes(self, df: DataFrame) -> DataFrame:
        hashes = df.select(xxhash64(*self._keys).alias("key_hash"))
        return broadcast(hashes) if df.count() <= BROADCAST_KEYS else hashes

    def _join(self, df: DataFrame, hashes: DataFrame, how: str) -> DataFrame:
        return df.join(hashes, xxhash64(*self._keys) == col("key_hash"), how)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self._keys), lit(num_buckets))

    def _bytes(self, version: Version) -> int:
        return version.read_json("size.json")["bytes"]

    def _publish(
        self, label: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        with self._output.publish(label) as version:
            version.write_table("rows", df, partition_by)
            version.write_json(
                "size.json",
                {"bytes": files.folder_bytes(self._spark, version.path("rows"))},
            )


def merge_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    fold: Callable[[DataFrame], DataFrame],
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Compute ``fold(df)`` for data with few duplicate keys, shuffling only key hashes and rows with duplicate keys.

    ``fold`` must leave rows with a unique key unchanged. ``keys_df`` is an optional DataFrame that is cheaper to scan
    for duplicates; it must contain each key at least as many times as ``df`` does.
    """
    key_hash = xxhash64(*keys)
    counts_df = (
        (df if keys_df is None else keys_df).groupBy(key_hash.alias("key_hash")).count()
    )
    duplicate_hashes_df = counts_df.filter("count > 1").select("key_hash")
    if duplicate_hashes_df.count() > BROADCAST_KEYS:
        return fold(df)
    unique_df, duplicates_df = (
        df.join(broadcast(duplicate_hashes_df), key_hash == col("key_hash"), how)
        for how in ("anti", "semi")
    )
    merged_df = fold(duplicates_df)
    return unique_df.select(merged_df.columns).union(merged_df)


def _buckets(version: Version) -> int:
    match = _COMPACTED_NAME_PATTERN.fullmatch(version.label)
    return int(match[2]) if match else 1
