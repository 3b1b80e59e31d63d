"""Work on texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text taken up at a time, unless one text is longer.
PART = 8_000_000


def parts(batch: pa.RecordBatch, column: int = 1, limit: int = PART) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices whose texts in ``column`` hold about ``limit`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_pylist()
    start = total = 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)
