"""Quality scores from an interpolated modified Kneser-Ney model of words.

The model counts all words and word pairs of trusted text.  It has one weight
for each of them, such that the log probability of a text is the sum of the
weights of the words and pairs it has.  Both the model and the words and pairs
of the documents are dealt out by hash, so neither has to fit into one machine;
they travel as packed arrays, a share of the documents at a time, so that they
take less disk space than the texts.  A document's perplexity is compared with
a quantile of the trusted documents of its language.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import parts
from lotwise.llm.shingles import mix, word_hashes
from lotwise.session import Scratch, materialize

#: Characters of scripts written without spaces (Thai to Khmer, kana, Han); each counts as a word.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\U00020000-\U0003ffff]")
#: Bits of a word's hash, and of the hash of a word or pair within its bucket.
WORD, GRAM = 48, 40
#: Stands before a word that is counted alone.
ALONE = np.uint64(1 << WORD)
#: Shares worked on one after another: of the pairs to count, of the pairs to weigh, of the documents.
PAIR_ROUNDS, MODEL_ROUNDS, TEXT_ROUNDS = 2, 4, 8
PAIRS = "bucket int, first binary, sizes binary, second binary, n binary, doc binary"
MODEL = "bucket int, grams binary, weights binary, lone binary"


def _bytes(values: np.ndarray, width: int) -> bytes:
    """The low bytes of 64-bit numbers: first all lowest ones, which leaves the zeros of small numbers together."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _numbers(column: Iterable[pa.BinaryScalar], width: int) -> np.ndarray:
    """The numbers in rows of ``_bytes``."""
    found = [np.zeros(0, np.uint64)]
    for data in column:
        planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(width, -1)
        wide = np.zeros((planes.shape[1], 8), np.uint8)
        wide[:, :width] = planes.T
        found.append(wide.reshape(-1).view(np.uint64))
    return np.concatenate(found)


def _starts(*sorted_values: np.ndarray) -> np.ndarray:
    """Where a run of equal values begins."""
    new = np.ones(len(sorted_values[0]), bool)
    new[1:] = reduce(np.logical_or, (v[1:] != v[:-1] for v in sorted_values))
    return np.flatnonzero(new)


def _one_doc(doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The document of each run, or 0 if it has several."""
    low = np.minimum.reduceat(doc, at)
    return np.where(low == np.maximum.reduceat(doc, at), low, np.uint64(0))


def _words(text: str | None) -> np.ndarray:
    text = text or ""
    return word_hashes(text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)) >> np.uint64(64 - WORD)


def _neighbours(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word with the one before it, and the place of its text.  Zero
    stands for both ends of a text; texts without words have none."""
    found = [_words(t) for t in texts.to_pylist()]
    sizes = np.array([len(w) + 1 if len(w) else 0 for w in found], np.int64)
    end = np.zeros(1, np.uint64)
    line = np.concatenate([end, *(x for w in found if len(w) for x in (w, end))])
    return line[:-1], line[1:], np.repeat(np.arange(len(found)), sizes)


def _summed(first: np.ndarray, second: np.ndarray, n: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, ...]:
    """Equal pairs as one, in the order of their first words."""
    _, place = np.unique(np.concatenate([first, second]), return_inverse=True)
    order = np.argsort(place[:len(first)] << 32 | place[len(first):])
    first, second = first[order], second[order]
    at = _starts(first, second)
    return first[at], second[at], np.add.reduceat(n[order], at), _one_doc(doc[order], at)


def _packed(first: np.ndarray, second: np.ndarray, n: np.ndarray, doc: np.ndarray) -> list[bytes]:
    at = _starts(first)
    sizes = np.diff(np.append(at, len(first)))
    return [_bytes(first[at], 6), _bytes(sizes, 5), _bytes(second, 6), _bytes(n, 5), _bytes(doc, 4)]


def _unpacked(pairs: pa.Table) -> tuple[np.ndarray, ...]:
    first = np.repeat(_numbers(pairs["first"], 6), _numbers(pairs["sizes"], 5).astype(np.int64))
    return first, _numbers(pairs["second"], 6), _numbers(pairs["n"], 5), _numbers(pairs["doc"], 4)


def _rows(rows: list[tuple], names: str, kinds: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names.split())


def _pairs(buckets: int, turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs of trusted texts whose first words fall into the buckets of this turn."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                first, second, text = _neighbours(part.column(1))
                mine = np.flatnonzero((first * np.uint64(buckets) >> np.uint64(WORD)) % np.uint64(PAIR_ROUNDS) == turn)
                if not len(mine):
                    continue
                doc = part.column(0).to_numpy().astype(np.uint32).astype(np.uint64)[text[mine]]
                found = _summed(first[mine], second[mine], np.ones(len(mine), np.uint64), doc)
                bucket = found[0] * np.uint64(buckets) >> np.uint64(WORD)
                at = [*_starts(bucket), len(bucket)]
                yield _rows([(int(bucket[a]), *_packed(*(x[a:b] for x in found))) for a, b in zip(at, at[1:])],
                            "bucket first sizes second n doc", [pa.int32()] + [pa.binary()] * 5)
    return count


def _merged(pairs: pa.Table) -> pa.Table:
    """All pairs of a bucket, and how many occur once, twice, three and four times."""
    found = _summed(*_unpacked(pairs))
    few = np.bincount(np.minimum(found[2], 5).astype(np.int64), minlength=6)[1:5].tolist()
    return pa.Table.from_batches([_rows([(pairs["bucket"][0].as_py(), *_packed(*found), *few)], "bucket first sizes second n doc n1 n2 n3 n4",
                                        [pa.int32()] + [pa.binary()] * 5 + [pa.int64()] * 4)])


def _endings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each bucket, with the number of different words before them there."""
    for batch in batches:
        for i in range(len(batch)):
            row = pa.Table.from_batches([batch.slice(i, 1)])
            first, second, _, doc = _unpacked(row)
            order = np.argsort(second)
            second = second[order]
            at = _starts(second)
            others = np.setdiff1d(first, second)
            word = np.concatenate([second[at], others]).view(np.int64)
            n = np.concatenate([np.diff(np.append(at, len(second))), np.zeros(len(others), np.int64)])
            one = np.concatenate([_one_doc(doc[order], at), others]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(word), row["bucket"][0].as_py(), np.int32)), pa.array(word),
                                              pa.array(n), pa.array(one, mask=n == 0)], ["bucket", "word", "n", "doc"])


def _discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What n-grams seen once, twice and more often give up for those never seen."""
    n1, n2, n3, n4 = n1 + 1, n2 + 1, n3 + 1, n4 + 1
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.05), i - 0.05) for i, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]


def _dealt(first: np.ndarray, second: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and hash of words and pairs."""
    gram = mix(mix(first) + second)
    return (gram >> np.uint64(54)) * np.uint64(buckets) >> np.uint64(10), gram & np.uint64((1 << GRAM) - 1)


def _weights(buckets: int, less: list[float], unknown: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Weights of the pairs of a bucket and of their first words."""
    def weigh(pairs: pa.Table, words: pa.Table) -> pa.Table:
        first, second, n, doc = _unpacked(pairs)
        order = np.argsort(words["word"].to_numpy())
        word, p, alone = (words[c].to_numpy()[order] for c in ("word", "p", "lone"))
        at = _starts(first)
        sizes = np.diff(np.append(at, len(first)))
        off = np.array([0, *less])[np.minimum(n, 3).astype(np.int64)]
        total = np.add.reduceat(n, at).astype(float)
        rest = np.add.reduceat(off, at) / total
        pair = np.log1p((n - off) / np.repeat(total * rest, sizes) / p[np.searchsorted(word, second.view(np.int64))])
        own = np.searchsorted(word, first[at].view(np.int64))
        bucket, gram = _dealt(np.concatenate([first, np.full(len(at), ALONE)]), np.concatenate([second, first[at]]), buckets)
        weight = np.concatenate([pair, np.log(p[own] / unknown * rest)])
        lone = np.concatenate([doc != 0, alone[own].astype(bool)])
        order = np.argsort(bucket)
        ends = [*_starts(bucket[order]), len(order)]
        # The last 16 bits of a weight are left out.
        rows = [(int(bucket[i[0]]), _bytes(gram[i], 5), _bytes(weight[i].view(np.uint64) >> np.uint64(16), 6), np.packbits(lone[i]).tobytes())
                for i in (order[a:b] for a, b in zip(ends, ends[1:]))]
        return pa.Table.from_batches([_rows(rows, "bucket grams weights lone", [pa.int32()] + [pa.binary()] * 3)])
    return weigh


def train(trusted: DataFrame, keep: Scratch, buckets: int, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, float]:
    """The model's weights in buckets, and the log probability of an unknown word.

    Words count by the number of different words before them.  The weight of
    a word is what it adds to the log probability of an unknown word, plus
    the log of the share it leaves to pairs never seen, as every word also
    comes before another.  The weight of a pair is what it adds to those.
    ``lone`` marks words and pairs that a single document has.
    """
    texts = trusted.select((F.hash(id_col).bitwiseOR(F.lit(1))).alias("doc"), F.col(text_col).alias("text"))
    counts = ", n1 long, n2 long, n3 long, n4 long"
    with Scratch(trusted.sparkSession) as passing:
        pairs = reduce(DataFrame.union, [passing.keep(
            texts.mapInArrow(_pairs(buckets, turn), PAIRS).groupBy("bucket").applyInArrow(_merged, PAIRS + counts)) for turn in range(PAIR_ROUNDS)])
        less = _discounts(*(x or 0 for x in pairs.agg(*(F.sum(f"n{i}") for i in range(1, 5))).first()))
        endings = pairs.select("bucket", "first", "sizes", "second", "n", "doc").mapInArrow(_endings, "bucket int, word long, n long, doc long")
        words = passing.keep(endings.groupBy("word").agg(
            F.sum("n").alias("n"), ((F.min("doc") == F.max("doc")) & (F.min("doc") != 0)).alias("lone")))
        few = {r["n"]: r["words"] for r in words.filter("n <= 4").groupBy("n").agg(F.count(F.lit(1)).alias("words")).collect()}
        taken = _discounts(*(few.get(i, 0) for i in range(1, 5)))
        off: Column = F.when(F.col("n") == 1, taken[0]).when(F.col("n") == 2, taken[1]).otherwise(taken[2])
        sums = words.agg(F.sum("n").alias("n"), F.sum(off).alias("off"), F.count(F.lit(1)).alias("words")).first()
        unknown = sums["off"] / sums["n"] / (sums["words"] + 1) if sums["words"] else 1.0
        chances = words.select("word", ((F.col("n") - off) / F.lit(sums["n"] or 1) + unknown).alias("p"), "lone")
        model = []
        for turn in range(MODEL_ROUNDS):
            mine = F.col("bucket") % MODEL_ROUNDS == turn
            asked = endings.filter(mine).select("bucket", "word").join(chances, "word")
            model.append(keep.keep(pairs.filter(mine).select("bucket", "first", "sizes", "second", "n", "doc").groupBy("bucket")
                                   .cogroup(asked.groupBy("bucket")).applyInArrow(_weights(buckets, less, unknown), MODEL)))
    return reduce(DataFrame.union, model), float(np.log(unknown))


def _asked(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words and pairs of texts by bucket: the ids of the texts that have any, how many each has, and which."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1 << 14):
                for part in parts(batch.slice(start, 1 << 14)):
                    first, second, text = _neighbours(part.column(1))
                    if not len(text):
                        continue
                    bucket, gram = _dealt(np.concatenate([first, np.full(len(first), ALONE)]), np.tile(second, 2), buckets)
                    # Bucket, text and hash fill 64 bits, so that one sort brings all in order.
                    line = np.sort(bucket << np.uint64(54) | np.tile(text, 2).astype(np.uint64) << np.uint64(GRAM) | gram)
                    at = _starts(line)
                    times, line = np.diff(np.append(at, len(line))), line[at]
                    owner = line >> np.uint64(GRAM)
                    heads = _starts(owner)
                    sizes = np.diff(np.append(heads, len(line)))
                    ends = [*_starts(owner[heads] >> np.uint64(14)), len(heads)]
                    edges = np.append(heads, len(line))
                    ids = part.column(0).take(pa.array((owner[heads] & np.uint64((1 << 14) - 1)).astype(np.int64)))
                    packed = [(int(owner[edges[a]] >> np.uint64(14)), _bytes(sizes[a:b], 5), _bytes(line[edges[a]:edges[b]], 5),
                               _bytes(times[edges[a]:edges[b]], 5)) for a, b in zip(ends, ends[1:])]
                    rows = _rows(packed, "bucket sizes grams n", [pa.int32()] + [pa.binary()] * 3)
                    yield rows.append_column("ids", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids))
    return ask


def _scored(asked: pa.Table, model: pa.Table) -> pa.Table:
    """What the words and pairs of a bucket add to the log probability of each text, with and without lone ones."""
    known, weight = _numbers(model["grams"], 5), (_numbers(model["weights"], 6) << np.uint64(16)).view(float)
    lone = np.concatenate([np.zeros(0, bool), *(np.unpackbits(np.frombuffer(bits.as_buffer(), np.uint8), count=len(g.as_buffer()) // 5).astype(bool)
                                                for bits, g in zip(model["lone"], model["grams"]))])
    # One more entry without weight takes what is unknown.
    order = np.argsort(known)
    known = np.append(known[order], np.uint64(1 << GRAM))
    weight = np.append(weight[order], 0.0)
    shared = np.where(np.append(lone[order], False), 0.0, weight)
    sums = [np.zeros((3, 0))]
    for row in zip(asked["grams"], asked["n"], asked["sizes"]):
        grams, n, sizes = (_numbers([x], 5) for x in row)
        at = np.searchsorted(known, grams)
        at[known[at] != grams] = len(known) - 1
        starts = (np.cumsum(sizes) - sizes).astype(np.int64)
        sums.append(np.add.reduceat(np.stack([weight[at], shared[at], np.ones(len(at))]) * n, starts, axis=1))
    return pa.table([asked["ids"].combine_chunks().flatten(), *map(pa.array, np.concatenate(sums, axis=1))], ["doc_id", "every", "shared", "n"])


def perplexities(docs: DataFrame, trusted_ids: DataFrame, model: DataFrame, unknown: float, keep: Scratch, buckets: int,
                 id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``doc_id``, ``lang``, ``trusted`` and ``perplexity`` per row; null for texts without words.

    What the model knows from a document alone doesn't count for that
    document, so that trusted documents are judged like all others.  Rows with
    equal ids are judged as one document, so repeating a row changes nothing.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    sums = []
    for turn in range(TEXT_ROUNDS):
        asked = texts.filter(F.pmod(F.xxhash64("doc_id"), F.lit(TEXT_ROUNDS)) == turn).mapInArrow(
            _asked(buckets), f"bucket int, sizes binary, grams binary, n binary, ids array<{kind}>")
        found = asked.groupBy("bucket").cogroup(model.groupBy("bucket")).applyInArrow(_scored, f"doc_id {kind}, every double, shared double, n double")
        sums.append(keep.keep(found.groupBy("doc_id").agg(*(F.sum(c).alias(c) for c in ("every", "shared", "n")))))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"))
    known = trusted_ids.select("doc_id", F.lit(True).alias("trusted"))
    # A text's words and its pairs are equally many.
    score = F.when(F.col("trusted"), F.col("shared")).otherwise(F.col("every")) / (F.col("n") / 2)
    return (rows.join(reduce(DataFrame.union, sums), "doc_id", "left").join(known, "doc_id", "left")
            .select("doc_id", "lang", F.coalesce("trusted", F.lit(False)).alias("trusted"), F.exp(-score - unknown).alias("perplexity")))


def judge_by_perplexity(docs: DataFrame, trusted_ids: DataFrame, quantile: float = 0.995, slack: float = 1.1,
                        buckets: int = 64) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``limit`` and ``kept`` for all ``docs``.

    ``trusted_ids`` names the trusted documents by ``doc_id``.  A document is
    kept up to ``slack`` times the given quantile of the trusted documents of
    its language; languages without any take the quantile of all.  Texts
    without words aren't kept.

    Words and pairs are dealt out over ``buckets`` (1,024 at most).  One task holds
    a bucket of the model, so very large tables need more; each text has a sum
    per bucket, so more take more disk space.
    """
    if not 0 < buckets <= 1 << 10:
        raise ValueError(f"buckets must be 1 to 1024, not {buckets}")
    spark = docs.sparkSession
    ids = trusted_ids.select("doc_id").distinct()
    with Scratch(spark) as keep:
        # Ids are small beside the texts, which a shuffle join would write to disk.
        model, unknown = train(docs.join(F.broadcast(ids), "doc_id", "left_semi"), keep, buckets)
        scored = materialize(perplexities(docs, ids, model, unknown, keep, buckets))
    high = F.percentile_approx("perplexity", quantile, 10_000) * slack
    trusted = scored.filter("trusted")
    limits = trusted.groupBy(F.coalesce("lang", F.lit("")).alias("of")).agg(high.alias("own"))
    overall = trusted.agg(high).first()[0]
    return (scored.join(limits, F.coalesce("lang", F.lit("")) == F.col("of"), "left")
            .withColumn("limit", F.coalesce("own", F.lit(overall).cast("double"), F.lit(float("inf"))))
            .select("doc_id", "lang", "perplexity", "limit",
                    F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(False)).alias("kept")))
