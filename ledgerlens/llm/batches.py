"""Helpers that rebatch a task's Arrow record batches to keep memory usage bounded."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerlens.llm.arrays import find_run_offsets, chunk_by_size

TEXT_BATCH_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 16


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batches with roughly ``max_bytes`` of ``text``. An oversized text gets its own batch and is never split."""
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        release_memory()
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + _ROW_OVERHEAD_BYTES
        )
        for row_slice in chunk_by_size(row_sizes, max_bytes):
            if pending and row_sizes[row_slice].sum() > remaining_bytes:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], max_bytes
            pending.append(batch[row_slice])
            remaining_bytes -= row_sizes[row_slice].sum()
    if pending:
        yield pa.concat_batches(pending)


def release_memory() -> None:
    """Release unused worker memory to the OS, and switch Arrow to the system allocator so it shares NumPy's heap."""
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group is split, yielding each batch with its group offsets."""
    remainder = None
    for batch in batches:
        if not batch.num_rows:
            continue
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        offsets = find_run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
        remainder = batch[offsets[-1] :]
        if offsets[-1]:
            yield batch[: offsets[-1]], offsets
    if remainder is not None:
        yield remainder, np.array([0, remainder.num_rows])
