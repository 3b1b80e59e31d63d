"""How far the word use of the sources of a language lies apart.

Every source gives each known term a probability, smoothed by one occurrence.
The divergence of source g from source h adds up (p - q)^2 / q over all terms.
Most terms are missing in most sources, so a sum is first taken as if every
term were missing in both.  What the terms of each source change in it follows
from how often each count occurs.  Terms that both have are corrected row by
row, as in Gustavson's sparse matrix product: a source scatters its terms
through an index from terms to sources into one dense sum per other source.

All numbers are whole: probabilities are in units of 1e-9, and quotients are
rounded down.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.batches import parts
from lotwise.session import materialize

#: A to Z in lower case; other ASCII characters that aren't letters separate terms.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Terms counted, or index entries taken up, at a time in a worker.
HELD = 300_000


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term, summed over as many texts as fit."""
    times: dict[tuple[str, str], Counter] = {}
    docs: dict[tuple[str, str], Counter] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in times.items():
            rows = pa.array(list(found), pa.binary())
            same = [pa.array([x], pa.string()).take(pa.array(np.zeros(len(found), np.int32))) for x in (lang, source)]
            yield pa.RecordBatch.from_arrays(
                [*same, rows, pa.array(list(found.values()), pa.int64()),
                 pa.array([docs[lang, source][t] for t in found], pa.int64())], ["lang", "source", "term", "n", "docs"])
        times.clear()
        docs.clear()

    for batch in batches:
        for part in parts(batch, 2):
            for lang, source, text in zip(*(c.to_pylist() for c in part.columns)):
                found = Counter(text.translate(_LETTERS).split())
                times.setdefault((lang, source), Counter()).update(found)
                docs.setdefault((lang, source), Counter()).update(found.keys())
            if sum(map(len, times.values())) > HELD:
                yield from flush()
    yield from flush()


def _probability(n: Column, total: Column) -> Column:
    """1 + floor(1e9 * (n + 1) / total), exact for counts of any size."""
    return 1 + F.call_function("div", F.lit(10 ** 9).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)"), total.cast("decimal(20,0)"))


def _gap(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q); below 2^63, as both lie between 1 and 1e9 + 1."""
    return F.call_function("div", (p - q) * (p - q), q)


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the terms that two sources share change in their divergence.

    Rows come ordered by language and term.  They are taken up in whole terms,
    about ``HELD`` rows at a time.
    """
    def gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    def codes(index: pa.Table, column: str) -> np.ndarray:
        return index.column(column).combine_chunks().dictionary_encode().indices.to_numpy()

    def rows(index: pa.Table) -> Iterator[pa.RecordBatch]:
        lang = index.column("lang").combine_chunks().dictionary_encode()
        term, place, p, none = codes(index, "term"), *(index.column(c).to_numpy() for c in ("place", "p", "none"))
        new = np.append(True, (np.diff(term) != 0) | (np.diff(lang.indices.to_numpy()) != 0))
        starts, of = np.flatnonzero(new), np.cumsum(new) - 1
        sizes = np.diff(np.append(starts, len(term)))
        group = lang.indices.to_numpy().astype(np.int64) * (place.max() + 1) + place
        order = np.argsort(group, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            count = sizes[of[own]]
            ends = np.cumsum(count)
            peer = np.arange(ends[-1]) + np.repeat(starts[of[own]] - ends + count, count)
            mine, g0 = np.repeat(p[own], count), none[own[0]]
            change = gap(mine, p[peer]) - gap(mine, none[peer]) - gap(g0, p[peer]) + gap(g0, none[peer])
            sums, met = np.zeros(place.max() + 1, np.int64), np.zeros(place.max() + 1, bool)
            np.add.at(sums, place[peer], change)
            met[place[peer]] = True
            met[place[own[0]]] = False
            peers = np.flatnonzero(met)
            first = pa.array(np.full(len(peers), own[0]))
            yield pa.RecordBatch.from_arrays([index.column("lang").combine_chunks().take(first), pa.array(np.full(len(peers), place[own[0]], np.int32)),
                                              pa.array(peers.astype(np.int32)), pa.array(sums[peers])], ["lang", "place", "peer", "value"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) > HELD:
            index = pa.Table.from_batches(held)
            term = codes(index, "term")
            whole = np.flatnonzero(term != term[-1])
            if len(whole):
                yield from rows(index.slice(0, whole[-1] + 1))
                held = index.slice(whole[-1] + 1).to_batches()
    if held and sum(map(len, held)):
        yield from rows(pa.Table.from_batches(held))


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200, text_col: str = "text", lang_col: str = "lang",
                      source_col: str = "source") -> DataFrame:
    """Divergence of every source from the others of its language, and the terms it uses more than its language.

    Terms are runs of letters (A to Z in lower case) and characters beyond
    ASCII, if at least ``min_docs`` documents of the language have them.
    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Rows of part ``pair`` name another source and the divergence from it; those
    of part ``term`` the ``top`` terms that are more frequent than in the whole
    language.  Ranks start with the greatest value; equal values follow the item.

    Null texts, languages and sources count as empty strings.  Repeated rows are
    documents of their own.  A language without known terms has divergences of 0.
    """
    def named(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    texts = docs.select(named(lang_col).alias("lang"), named(source_col).alias("source"), named(text_col).cast("binary").alias("text"))
    # Partitions of whole terms serve the sums of sources and of languages alike.
    counted = (texts.mapInArrow(_term_counts, "lang string, source string, term binary, n long, docs long")
               .repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    of_term = Window.partitionBy("lang", "term")
    kept = materialize(counted.withColumns({"in_lang": F.sum("n").over(of_term), "in_docs": F.sum("docs").over(of_term)})
                       .filter(F.col("in_docs") >= min_docs).select("lang", "source", "term", "n", "in_lang"))

    # Sizes of all groups, also of those without known terms.
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    langs = materialize(kept.groupBy("lang", "term").agg(F.first("in_lang").alias("n")).groupBy("lang")
                        .agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_words")))
    groups = (texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
              .fillna(0, ["words", "terms", "lang_words"])
              .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")))
              .withColumn("all", F.col("words") + F.col("terms"))
              .withColumn("none", F.when(F.col("all") > 0, _probability(F.lit(0), F.col("all"))).otherwise(1)))
    groups = materialize(groups)
    used = materialize(kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "place", "none", _probability(F.col("n"), F.col("all")).alias("p"),
        _probability(F.col("in_lang"), F.col("lang_words") + F.col("terms")).alias("q")))

    own, peer = groups.alias("g"), groups.select("lang", F.col("place").alias("peer"), F.col("source").alias("item"), F.col("none").alias("peer_none"))
    pairs = own.join(peer, "lang").filter("place <> peer")
    base = pairs.select("lang", "place", "peer", (F.col("terms") * _gap(F.col("none"), F.col("peer_none"))).alias("value"))
    # Terms with one probability in a source change its sums alike, so they are counted first.
    alike = used.groupBy("lang", "place", "none", "p").agg(F.count(F.lit(1)).alias("times"))
    against = alike.join(peer.drop("item"), "lang").filter("place <> peer")
    p, g0, h0 = F.col("p"), F.col("none"), F.col("peer_none")
    sides = F.explode(F.array(
        F.struct(F.col("place").alias("a"), F.col("peer").alias("b"), (_gap(p, h0) - _gap(g0, h0)).alias("change")),
        F.struct(F.col("peer").alias("a"), F.col("place").alias("b"), (_gap(h0, p) - _gap(h0, g0)).alias("change"))))
    single = against.select("lang", "times", sides.alias("s")).select(
        "lang", F.col("s.a").alias("place"), F.col("s.b").alias("peer"), (F.col("times") * F.col("s.change")).alias("value"))
    both = (used.select("lang", "term", "place", "none", "p").repartition("lang", "term").sortWithinPartitions("lang", "term")
            .mapInArrow(_shared_terms, "lang string, place int, peer int, value long"))
    summed = base.union(single).union(both).groupBy("lang", "place", "peer").agg(F.sum("value").alias("value"))
    apart = (summed.join(groups.select("lang", "place", "source"), ["lang", "place"]).join(peer.drop("peer_none"), ["lang", "peer"])
             .select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    typical = used.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                                          _gap(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = typical.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return apart.withColumn("rank", F.row_number().over(order)).unionByName(ranked)
