"""Removal of benchmark texts from training documents.

By the q-gram lemma, a passage of m characters with at most k edits still
shares m + 1 - q(k + 1) of its q-grams with the original, all near one
diagonal.  Shared q-grams are counted in overlapping bands of diagonals, bands
that meet the bound are aligned within their width, and only passages within
the edit budget are reported.

Q-grams that recur within a benchmark text, as in a row of dashes, are taken as
shared by every band, so their hits needn't be counted.  A text of little else
is aligned wherever any of its q-grams occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import parts
from lotwise.llm.shingles import mix

#: Edits allowed as a share of the benchmark text's length.
EDITS = 0.05
#: With one edit in 20 characters, a text of any length keeps one of its 10-grams.
Q = 10
#: A q-gram that a benchmark text has more often isn't counted.
FEW = 4
#: Characters of benchmark text searched for at a time, and diagonals aligned at a time.
BLOCK, WIDE = 2_000_000, 20_000
#: Size of the table that tells most q-grams apart from those of the benchmark.
BITS = 22


def plain(text: str | None) -> str:
    """Lower-case text with white space of any length as one space."""
    return " ".join((text or "").lower().split())


def _windows(points: np.ndarray, width: int) -> np.ndarray:
    """Hash of every window of ``width`` values, joined from two halves."""
    if width == 1:
        return points
    left = _windows(points, width // 2)
    right = left if width % 2 == 0 else _windows(points, width - width // 2)
    count = len(points) - width + 1
    shift = np.uint64(pow(0x100000001B3, width - width // 2, 1 << 64))
    return left[:count] * shift + right[width // 2:width // 2 + count]


def grams(text: str) -> np.ndarray:
    """64-bit hashes of the overlapping q-grams."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return mix(_windows(points, Q)) if len(points) >= Q else np.empty(0, np.uint64)


def points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def banded_distance(pattern: np.ndarray, text: np.ndarray, first: int, last: int) -> tuple[int, int]:
    """Fewest edits that turn ``pattern`` into a stretch of ``text``, and where it ends.

    Only alignments on the diagonals ``first`` to ``last`` count; diagonal d holds
    the places i of the pattern and i + d of the text.
    """
    offsets = np.arange(last - first + 1)
    far, row = len(pattern) + len(text) + 1, np.zeros(len(offsets), np.int64)
    # Characters from the one before the first diagonal on; there are none outside the text.
    around = np.full(len(pattern) + len(offsets) + 1, 0xFFFFFFFF, np.uint32)
    begin, end = max(first - 1, 0), min(first - 1 + len(around), len(text))
    if begin < end:
        around[begin - first + 1:end - first + 1] = text[begin:end]
    for i, c in enumerate(pattern, 1):
        step = np.minimum(row + (around[i:i + len(offsets)] != c), np.append(row[1:], far) + 1)
        row = np.minimum.accumulate(step - offsets) + offsets
    ends = len(pattern) + first + offsets
    row = np.where((ends >= 0) & (ends <= len(text)), row, far)
    best = int(row.argmin())
    return int(row[best]), int(ends[best])


class Benchmark:
    """Benchmark texts with an index of their q-grams."""

    def __init__(self, items: list[tuple[int, str]]):
        texts = [plain(t) for _, t in items]
        self.ids, self.patterns = [i for i, _ in items], [points(t) for t in texts]
        hashed = [grams(t) for t in texts]
        owner = np.repeat(np.arange(len(hashed)), [len(h) for h in hashed])
        place = np.concatenate([np.arange(len(h)) for h in hashed]) if hashed else np.empty(0, np.int64)
        values = np.concatenate(hashed) if hashed else np.empty(0, np.uint64)
        order = np.lexsort((place, owner, values))
        values, owner, place = values[order], owner[order], place[order]
        sizes = np.array([len(p) for p in self.patterns], np.int64)
        self.edits = (sizes * EDITS).astype(np.int64)

        # One entry for each q-gram of a text, with its first and last place.
        starts = np.flatnonzero(np.append(True, (values[1:] != values[:-1]) | (owner[1:] != owner[:-1]))[:len(values)])
        times = np.diff(np.append(starts, len(values)))
        uncounted = np.bincount(owner[starts], np.where(times > FEW, times, 0), len(items)).astype(np.int64)
        self.least = sizes + 1 - Q * (self.edits + 1) - uncounted
        counted = np.repeat(times <= FEW, times) & (self.least[owner] > 0)
        loose = self.least[owner[starts]] <= 0
        ends = starts + times - 1
        #: Value, text, first and last place of single q-grams, and of all those of texts with few others.
        self.single = values[counted], owner[counted], place[counted], place[counted]
        self.wide = tuple(x[loose] for x in (values[starts], owner[starts], place[starts], place[ends]))
        self.seen = np.zeros(1 << BITS, bool)
        self.seen[values >> np.uint64(64 - BITS)] = True

    @staticmethod
    def _hits(index: tuple[np.ndarray, ...], hashed: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text and lowest and highest diagonal of each q-gram shared with the index."""
        values, owner, first, last = index
        low, high = (np.searchsorted(values, hashed[at], side) for side in ("left", "right"))
        times = high - low
        hits = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        return owner[hits], np.repeat(at, times) - last[hits], np.repeat(at, times) - first[hits]

    def _stretches(self, hashed: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Text and diagonals from and to which it may occur, without overlaps."""
        at = np.flatnonzero(self.seen[hashed >> np.uint64(64 - BITS)])
        owner, diagonal, _ = self._hits(self.single, hashed, at)
        # Bands of 2k + 2 diagonals that start every k + 1: any k + 1 diagonals lie in one whole band.
        step = self.edits[owner] + 1
        lower = diagonal // step
        bands, counts = np.unique(np.concatenate([np.stack([owner, lower], 1), np.stack([owner, lower - 1], 1)]), axis=0, return_counts=True)
        item, band = bands[counts >= self.least[bands[:, 0]]].T
        step = self.edits[item] + 1
        wide = self._hits(self.wide, hashed, at)
        item, low, high = (np.concatenate(x) for x in zip((item, band * step, (band + 2) * step - 1), wide))
        order = np.lexsort((low, item))
        item, low, high = item[order], low[order] - self.edits[item[order]], high[order] + self.edits[item[order]]
        for own in np.split(np.arange(len(item)), np.flatnonzero(np.diff(item)) + 1):
            if len(own):
                top = np.maximum.accumulate(high[own])
                new = np.flatnonzero(np.append(True, low[own][1:] > top[:-1] + 1))
                yield from zip(item[own][new].tolist(), low[own][new].tolist(), top[np.append(new[1:], len(own)) - 1].tolist())

    def find(self, text: str | None) -> Iterator[tuple[int, int, int]]:
        """(item, end in the plain text, edits) of each benchmark text found."""
        text = plain(text)
        hashed = grams(text)
        if not self.seen[hashed >> np.uint64(64 - BITS)].any():
            return
        characters, best = points(text), {}
        for item, low, high in self._stretches(hashed):
            k = int(self.edits[item])
            for first in range(low, high + 1, WIDE):
                if best.get(item, (1,))[0] == 0:
                    break
                # Alignments may drift by k diagonals beyond the cut.
                found = banded_distance(self.patterns[item], characters, first - k, min(first + WIDE - 1, high) + k)
                if found[0] <= k:
                    best[item] = min(best.get(item, found), found)
        for item, (edits, end) in best.items():
            yield self.ids[item], end, edits


def find_benchmark_texts(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark texts inside documents, up to a twentieth of their characters edited.

    Returns ``doc_id``, ``item_id``, ``end`` (position in the document's plain
    text) and ``edits``, one row per document and item found.  Case and the
    length of white space don't matter.  Null texts match nothing, and neither
    do benchmark texts of fewer than ``Q`` characters.

    Benchmark texts are sent to the tasks in blocks of bounded size; a larger
    benchmark takes further passes over the documents.  Equal ones are searched
    for once.  Rows with equal document ids are searched one by one.
    """
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).dropna(subset=["text"])
    different = items.groupBy("text").agg(F.min("item").alias("item"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kinds = rows.schema["doc_id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()
    total = different.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // BLOCK + 1

    def search(block: int) -> DataFrame:
        own = different.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).select("item", "text").collect()
        index = docs.sparkSession.sparkContext.broadcast(Benchmark([tuple(r) for r in own]))

        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in parts(batch):
                    ids, texts = part.column(0).to_pylist(), part.column(1).to_pylist()
                    found = [(i, *hit) for i, text in zip(ids, texts) for hit in index.value.find(text)]
                    if found:
                        yield pa.RecordBatch.from_pylist(
                            [dict(zip(("doc_id", "item_id", "end", "edits"), row)) for row in found],
                            schema=pa.schema([("doc_id", part.schema.field(0).type), ("item_id", pa.int64()),
                                              ("end", pa.int64()), ("edits", pa.int64())]))

        return rows.mapInArrow(find, f"doc_id {kinds[0]}, item_id long, end long, edits long")

    found = search(0)
    for block in range(1, blocks):
        found = found.union(search(block))
    same = items.join(different.withColumnRenamed("item", "first"), "text").select("first", "item")
    return (found.join(same, found["item_id"] == same["first"])
            .select("doc_id", F.col("item").alias("item_id"), "end", "edits"))
