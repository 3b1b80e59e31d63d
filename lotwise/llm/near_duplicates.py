"""Near-duplicate documents by min-max hashing.

Every permutation of the shingles gives two signature values, the smallest and
the largest, so a signature takes half as many hash evaluations.  Bands of four
values (two permutations) bring similar documents into common buckets:
documents of similarity 0.75 share one of the 32 bands but for about 5 pairs in
a million.  All links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.batches import parts
from lotwise.llm.components import connected_components
from lotwise.llm.shingles import mix, shingle_set
from lotwise.session import materialize

BANDS = 32
#: Shingles hashed at a time, which bounds the memory for very long texts.
BLOCK = 20_000


def signature(shingles: np.ndarray, bands: int = BANDS) -> np.ndarray:
    """One bucket key per band from the minima and maxima of two permutations."""
    factors = mix(np.arange(1, 2 * bands + 1, dtype=np.uint64)) | np.uint64(1)
    low, high = np.full(2 * bands, np.iinfo(np.uint64).max), np.zeros(2 * bands, np.uint64)
    for start in range(0, len(shingles), BLOCK):
        hashed = shingles[start:start + BLOCK] * factors[:, None]
        hashed ^= hashed >> np.uint64(32)
        low, high = np.minimum(low, hashed.min(1)), np.maximum(high, hashed.max(1))
    keys = np.arange(bands, dtype=np.uint64)
    for values in (low[::2], high[::2], low[1::2], high[1::2]):
        keys = mix(keys * np.uint64(31) + values)
    return keys.view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch):
            rows = []
            for text in part.column(1).to_pylist():
                s = shingle_set(text)
                marks = [int(s.sum()), int(mix(s).sum())] if len(s) else [0, 0]
                rows.append((len(s), *np.array(marks, np.uint64).view(np.int64).tolist(),
                             signature(s) if len(s) else []))
            sizes, first, second, bands = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(second, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "first", "second", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch):
            sets = [shingle_set(text).view(np.int64) for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets share at least ``percent`` of their union."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return (pairs.join(left, "a").join(right, "b")
            .select("a", "b", (F.size("x") + F.size("y")).alias("total"), shared.alias("shared"))
            .filter(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b"))


def _rare_pairs(open_ids: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that can still reach ``percent``.

    Two sets that similar share one of their rarest shingles: for the larger
    set within its ``(100 - percent)`` rarest percent, for the smaller within
    fewer still.  Shingles that only one document has come first and pair
    nothing, so documents that merely share a common passage form no pairs.
    """
    share = percent / 100
    each = sets.join(open_ids, "id").select("id", "component", F.size("shingles").alias("n"),
                                            F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("docs"))
    rarest = Window.partitionBy("id").orderBy("docs", "shingle")
    ranked = (each.join(common, "shingle").withColumn("rank", F.row_number().over(rarest))
              .withColumn("known", F.sum((F.col("docs") > 1).cast("int")).over(Window.partitionBy("id")))
              .filter((F.col("docs") > 1) & (F.col("rank") <= F.col("n") - F.ceil(share * F.col("n")) + 1)))
    ranked = materialize(ranked)
    x = ranked.filter(F.col("rank") <= F.col("n") - F.ceil(2 * share / (1 + share) * F.col("n")) + 1).alias("x")
    y = ranked.alias("y")
    # The first shingle that both have leaves room for all the others that they must share.
    after = F.least(F.col("x.n") - F.col("x.rank"), F.col("y.n") - F.col("y.rank"), F.col("x.known") - 1, F.col("y.known") - 1)
    reach = (after + 1) * (1 + share) >= share * (F.col("x.n") + F.col("y.n"))
    return (x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.component") != F.col("y.component"))
                   & (F.struct("x.n", "x.id") < F.struct("y.n", "y.id")) & (F.col("x.n") >= share * F.col("y.n")) & reach)
            .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity
    of at least ``percent``/100, directly or over other documents.

    Returns per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest id of its group) and ``kept`` (whether it is that document).
    Texts that are null or without words have no shingles and stay alone.  Ids
    should be unique; rows with equal ids belong to the same group.

    Equal sets are first reduced to one document.  In each bucket every
    document is compared with the first one, which joins groups of copies in
    linear work.  Buckets that still hold several groups are settled by the
    rarest shingles of their documents.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    signed = materialize(texts.mapInArrow(
        _signatures, f"doc_id {kind}, n_shingles long, first long, second long, bands array<long>"))
    alike = ["n_shingles", "first", "second"]
    filled = signed.filter("n_shingles > 0")
    firsts = filled.groupBy(*alike).agg(F.min("doc_id").alias("rep"))
    copies = materialize(filled.select("doc_id", *alike).join(firsts, alike).select("doc_id", "rep"))

    keys = (filled.join(firsts.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi")
            .select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket")))
    heads = keys.groupBy("bucket").agg(F.min("id").alias("head"), F.max("id").alias("last")).filter("head < last")
    shared = materialize(keys.join(heads.select("bucket", "head"), "bucket"))

    compared = shared.select("id").distinct()
    sets = materialize(texts.join(compared, texts["doc_id"] == compared["id"], "left_semi")
                       .mapInArrow(_sets, f"id {kind}, shingles array<long>"))
    pairs = shared.filter("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    links = materialize(_confirmed(pairs, sets, percent))
    groups = connected_components(links)

    placed = shared.join(groups, "id", "left").select("bucket", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")) \
        .filter("least < most").select("bucket")
    open_ids = materialize(placed.join(mixed, "bucket", "left_semi").select("id", "component").distinct())
    late = _confirmed(_rare_pairs(open_ids, sets, percent), sets, percent)
    groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(late))

    found = copies.join(groups.withColumnRenamed("id", "rep"), "rep", "left") \
        .select("doc_id", F.coalesce("component", "rep").alias("component_id")).distinct()
    return (signed.select("doc_id", "n_shingles").join(found, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))
