"""Passages that several documents share, by a sparse suffix array.

Only suffixes at minimisers are kept: in every window of word sequences, the
one with the smallest hash.  Two documents that share a passage of 50 words
keep the same suffix inside it.  Sorted suffixes bring equal text side by
side; neighbours are compared and their match is extended to both sides.  That
compares all suffixes that start alike as long as they are few.  Where they are
many, the 50-word windows around them are grouped by hash instead, which finds
every shared one without comparing pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.batches import parts
from lotwise.llm.shingles import mix, word_hashes
from lotwise.session import materialize

LEAST = 50
SEED = 12
LEFT = LEAST - SEED
#: Rows after a suffix in sorted order that it is compared with.  Word sequences
#: that occur too often for all to be compared are grouped by window.
NEAR = 4


def sequences(words: np.ndarray) -> np.ndarray:
    """Hashes of all sequences of 12 words."""
    seeds = np.zeros(max(len(words) - SEED + 1, 0), np.uint64)
    for k in range(SEED):
        seeds = seeds * np.uint64(0x9E3779B97F4A7C15) + words[k:k + len(seeds)]
    return mix(seeds)


def minimisers(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Positions of the kept word sequences, their hashes, and the first and
    last (exclusive) of the 50-word windows in which each is the smallest."""
    if len(words) < LEAST:
        none = np.empty(0, np.int64)
        return none, none.view(np.uint64), none, none
    seeds = sequences(words)
    windows = np.lib.stride_tricks.sliding_window_view(seeds, LEFT + 1)
    smallest = np.concatenate([windows[i:i + 50_000].argmin(1) + np.arange(i, min(i + 50_000, len(windows)))
                               for i in range(0, len(windows), 50_000)])
    at, first = np.unique(smallest, return_index=True)
    return at, seeds[at], first, np.append(first[1:], len(windows))


def window_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of all windows of 50 words, from the sequences that cover them."""
    seeds = sequences(words)
    total = np.zeros(len(words) - LEAST + 1, np.uint64)
    for k in (*range(0, LEFT, SEED), LEFT):
        total = total * np.uint64(0x9E3779B97F4A7C15) + seeds[k:k + len(total)]
    return mix(total)


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch):
            found = [minimisers(word_hashes(t)) for t in part.column(1).to_pylist()]
            rows = np.repeat(np.arange(len(found)), [len(x[0]) for x in found])
            at, seed, first, last = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows)), pa.array(at.astype(np.int32)), pa.array(seed.view(np.int64)),
                 pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], ["doc_id", "at", "seed", "first", "last"])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words after (50) and before (38) each seed that is repeated a few times,
    four bytes a word, and the hashes of the windows around frequent ones."""
    names = ["doc_id", "at", "suffix", "before", "hash"]
    for batch in batches:
        for part in parts(batch):
            rows, ats, right, left = [], [], [], []
            owners, starts, hashes = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            for i, (text, places, runs) in enumerate(zip(*(part.column(k).to_pylist() for k in (1, 2, 3)))):
                full = word_hashes(text)
                words = (full >> np.uint64(32)).astype(">u4")
                for at in places:
                    rows.append(i)
                    ats.append(at)
                    right.append(words[at:at + LEAST].tobytes())
                    left.append(words[max(at - LEFT, 0):at][::-1].tobytes())
                if runs:
                    at = np.concatenate([np.arange(r["first"], r["last"]) for r in runs])
                    owners.append(np.full(len(at), i))
                    starts.append(at)
                    hashes.append(window_hashes(full)[at])
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(rows, pa.int64())), pa.array(ats, pa.int32()), pa.array(right, pa.binary()),
                 pa.array(left, pa.binary()), pa.nulls(len(rows), pa.int64())], names)
            at = np.concatenate(starts)
            none = pa.nulls(len(at), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(np.concatenate(owners))), pa.array(at.astype(np.int32)), none, none,
                 pa.array(np.concatenate(hashes).view(np.int64))], names)


def _matrix(runs: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(r.ljust(4 * width, b"\0") for r in runs), ">u4").reshape(-1, width)


def _common(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Length of the common start of each pair of rows; missing words end it."""
    same = (x == y) & (x != 0)
    return np.where(same.all(1), x.shape[1], (~same).argmax(1))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Matches of sorted suffixes as (doc_id, start, end), and the rows at the
    edges of the partition, to be compared with those of other partitions."""
    table, last, first = None, None, True
    for batch in batches:
        table = pa.Table.from_batches([batch]) if last is None else pa.concat_tables([last, pa.Table.from_batches([batch])])
        ids, at = table["doc_id"].combine_chunks(), table["at"].to_numpy()
        right, left = _matrix(table["suffix"].to_pylist(), LEAST), _matrix(table["before"].to_pylist(), LEFT)
        numbers = ids.dictionary_encode().indices.to_numpy() if len(ids) else np.empty(0, np.int64)
        rows, starts, ends = [], [], []
        for step in range(1, min(NEAR, len(at) - 1) + 1):
            r, b = _common(right[:-step], right[step:]), _common(left[:-step], left[step:])
            i = np.flatnonzero((r + b >= LEAST) & (numbers[:-step] != numbers[step:]))
            for j in (i, i + step):
                rows.append(j)
                starts.append(at[j] - b[i])
                ends.append(at[j] + r[i])
        if rows:
            row, start, end = (np.concatenate(x).astype(np.int64) for x in (rows, starts, ends))
            none = pa.nulls(len(row), pa.binary())
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(row)), pa.array(start.astype(np.int32)), pa.array(
                end.astype(np.int32)), none, none], ["doc_id", "at", "end", "suffix", "before"])
        if first:
            yield from _edge(table.slice(0, NEAR))
            first = False
        last = table.slice(max(len(table) - NEAR, 0))
    if last is not None:
        yield from _edge(last)


def _edge(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    ended = rows.add_column(2, "end", pa.nulls(len(rows), pa.int32()))
    yield from ended.combine_chunks().to_batches()


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of 50 words or more that another document has too.

    Returns ``doc_id``, ``start`` and ``end`` (word positions, end exclusive),
    one row per passage; touching passages are joined.  Words are compared
    without regard to the case of A to Z.  Documents that are null, shorter or
    share nothing have no rows.  Ids must be unique to count as different
    documents.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    seeds = materialize(texts.mapInArrow(_seeds, f"doc_id {kind}, at int, seed long, first int, last int"))
    # Groups are written before they are joined back: a join that shuffles both
    # sides can be split where one sequence or window has very many rows.
    shared = materialize(seeds.groupBy("seed").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count(F.lit(1)).alias("n"))
                         .filter("a < b").select("seed", (F.col("n") > NEAR + 1).alias("frequent")))
    places = seeds.join(shared, "seed").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.when(~F.col("frequent"), F.col("at")))).alias("places"),
        F.collect_list(F.when(F.col("frequent"), F.struct("first", "last"))).alias("runs"))
    marked = materialize(texts.join(places, "doc_id").mapInArrow(
        _suffixes, f"doc_id {kind}, at int, suffix binary, before binary, hash long"))
    suffixes = marked.filter("hash IS NULL").drop("hash")
    windows = marked.filter("hash IS NOT NULL").select("doc_id", F.col("at").alias("start"), "hash")
    common = materialize(windows.groupBy("hash").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("hash"))
    grouped = (windows.join(common, "hash", "left_semi")
               .select("doc_id", "start", (F.col("start") + LEAST).alias("end")))

    order = ["suffix", "before", "doc_id", "at"]
    matched = f"doc_id {kind}, at int, end int, suffix binary, before binary"
    sorted_rows = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    found = materialize(sorted_rows.mapInArrow(_neighbours, matched))
    # A few rows per partition: what lies on both sides of each border.
    edges = found.filter("end IS NULL").drop("end").distinct().coalesce(1).sortWithinPartitions(*order)
    across = edges.mapInArrow(_neighbours, matched)
    spans = found.union(across).filter("end IS NOT NULL").select("doc_id", F.col("at").alias("start"), "end").distinct().union(grouped)

    before = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("doc_id").orderBy("start", "end")
    return (spans.withColumn("new", (F.col("start") > F.coalesce(F.max("end").over(before), F.lit(-1))).cast("int"))
            .withColumn("passage", F.sum("new").over(so_far)).groupBy("doc_id", "passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("passage"))
