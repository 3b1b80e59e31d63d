"""The digests, counts and checksums of the text queries equal plain Python,
on the smallest tables and on the odd ones (nulls and repeated rows)."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece

from lotwise.llm import queries
from lotwise.llm.secrets import KINDS
from tests.conftest import scale_dir

WORD = re.compile(r"[^ \t-\r]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def documents(request, spark):
    folder = scale_dir(request.param)
    return folder, {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def rows_by_id(frame, documents):
    rows = frame.collect()
    assert {r["doc_id"] for r in rows} == set(documents)
    return [(r, documents[r["doc_id"]]["text"] or "") for r in rows]


def test_token_digests_equal_the_library(spark, documents):
    folder, docs = documents
    codec = sentencepiece.SentencePieceProcessor(model_proto=queries.vocabulary())
    for row, text in rows_by_id(queries.token_digests(spark, folder), docs):
        ids = codec.encode(text, add_bos=True, add_eos=True)
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row["decoded_sha256"] == sha256(codec.decode(ids).encode()).hexdigest()


def test_secret_digests_equal_plain_patterns(spark, documents):
    folder, docs = documents
    patterns = (r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", r"AKIA[A-Z0-9]+", r"[0-9a-f]+")
    for row, text in rows_by_id(queries.secret_spans(spark, folder), docs):
        spans = sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(patterns) for m in re.finditer(pattern, text, re.ASCII)
                       if (len(m[2]) >= 6 if kind == 0 else len(m[0]) >= (20, 24)[kind - 1]))
        assert [row[f"n_{k}"] for k in KINDS[:3]] == [sum(s[1] == k for s in spans) for k in range(3)]
        listed = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans]
        assert row["base_sha256"] == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row["spans"].split(",")) or not listed


def test_shards_hold_every_document_once(spark, documents):
    folder, docs = documents
    slots = defaultdict(list)
    for row, text in rows_by_id(queries.shard_assignment(spark, folder), docs):
        assert row["size"] == len(text.encode()) + 16 and row["text_crc32"] == zlib.crc32(text.encode())
        assert row["grown_shard"] in (row["shard"], queries.SHARDS)
        slots[row["shard"]].append(row["slot"])
    assert set(slots) <= set(range(queries.SHARDS))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_text_counts_of_the_quality_verdicts(spark, documents):
    folder, docs = documents
    for row, text in rows_by_id(queries.quality_verdicts(spark, folder), docs):
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"], row["base_failed"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row["kept"])


def test_near_duplicate_groups_equal_all_pairs(spark, documents):
    folder, docs = documents

    def shingles(text):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        width = min(5, len(words))
        return frozenset(tuple(words[i:i + width]) for i in range(len(words) - width + 1)) if width else frozenset()

    sets, holders, group = {i: shingles(r["text"]) for i, r in docs.items()}, defaultdict(list), {i: i for i in docs}
    for i, own in sorted(sets.items()):
        met = Counter(j for s in own for j in holders[s])
        for j, common in met.items():
            if 100 * common >= 75 * (len(own) + len(sets[j]) - common) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
        for s in own:
            holders[s].append(i)
    for row, _ in rows_by_id(queries.near_duplicate_groups(spark, folder), docs):
        assert (row["n_shingles"], row["component_id"], row["kept"]) == (
            len(sets[row["doc_id"]]), group[row["doc_id"]], group[row["doc_id"]] == row["doc_id"])


def test_languages_are_named_for_texts_with_letters(spark, documents):
    folder, docs = documents
    learned = {r["lang"] for i, r in docs.items() if r["lang"] is not None and zlib.crc32(str(i).encode()) % 4 != 2}
    for row, text in rows_by_id(queries.document_languages(spark, folder), docs):
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert row["lang_pred"] in learned if any(c.isalpha() for c in text) else row["lang_pred"] == "und"
        assert 0 <= row["score"] <= 1


def test_source_mix_sizes_and_targets(spark, documents):
    folder, docs = documents
    sizes, taken = Counter(), Counter()
    for row, text in rows_by_id(queries.source_mix(spark, folder), docs):
        source = docs[row["doc_id"]]["source"]
        assert row["size"] == len(WORD.findall(text)) and row["taken"] <= 2 * row["size"]
        sizes[source] += row["size"]
        taken[source] += row["taken"]
    for row in queries.source_mix(spark, folder).select("source", "source_size", "target").distinct().collect():
        assert row["source_size"] == sizes[row["source"]] and row["target"] <= 2 * row["source_size"] + 1e-6
