"""Text-preparation steps against brute-force versions and exact round trips,
on small made-up texts that include null, empty, repeated and very long ones."""

from __future__ import annotations

import contextlib
import math
import os
import random
import re
import threading
from collections import Counter

import numpy as np
import pytest

from lotwise.llm.components import connected_components
from lotwise.llm.decontamination import find_benchmark_texts
from lotwise.llm.language_id import identify_languages, learn_languages
from lotwise.llm.language_model import judge_by_perplexity
from lotwise.llm.near_duplicates import near_duplicates
from lotwise.llm.quality_votes import judge
from lotwise.llm.queries import vocabulary
from lotwise.llm.quotations import link_quotations
from lotwise.llm.repeated_passages import repeated_passages
from lotwise.llm.secrets import ACCESS_KEY, ASSIGNED, HEX_RUN, dismissal_limits, find_secrets, redact
from lotwise.llm.sentencepiece_codec import Codec, encode_documents
from lotwise.llm.sharding import assign_shards
from lotwise.session import checkpoint_dir
from pyspark.sql import functions as F

#: ``shingles``, ``text_words`` and ``rank`` clash with names used inside the steps.
SCHEMA = "doc_id long, text string, lang string, shingles int, words string, rank int"


def sentence(rng: random.Random, n: int, stem: str = "") -> str:
    return " ".join(stem + "".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: copies, edited copies, shared passages and odd rows."""
    rng = random.Random(7)
    base, passage = sentence(rng, 200), sentence(rng, 60)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one two", 4: "One  TWO", 5: base, 6: base.upper(), 7: base}
    for i in range(8, 16):
        words = base.split()
        words[rng.randrange(200)] = "edited"
        out[i] = " ".join(words)
    for i in range(16, 40):
        out[i] = f"{sentence(rng, 30 + i)} {passage} {sentence(rng, 20)}"
    for i in range(40, 60):
        out[i] = sentence(rng, rng.randint(5, 300))
    out[60] = sentence(rng, 30_000)
    out[61] = "same line here\n" * 30 + "a b c d e a b c d e"
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "xx", 1, "w", 2) for i, t in texts.items()], SCHEMA).repartition(4)


def shingle_sets(texts):
    words = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for i, t in texts.items()}
    words = {i: re.findall("[^\x20\x09-\x0D]+", t) for i, t in words.items()}
    return {i: {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set() for i, w in words.items()}


def test_near_duplicates_match_all_pairs(texts, docs):
    sets = shingle_sets(texts)
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    assert {i: r["component_id"] for i, r in got.items()} == group
    assert {i: r["n_shingles"] for i, r in got.items()} == {i: len(s) for i, s in sets.items()}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (201, 200), (300, 300)], "a long, b long")
    got = {r["id"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(101)}, 200: 200, 201: 200}


def test_shared_passages_are_found(texts, docs):
    found = {r["doc_id"]: r for r in repeated_passages(docs).collect() if 16 <= r["doc_id"] < 40}
    assert set(found) == set(range(16, 40))
    assert all(r["start"] == 30 + i and r["end"] == 90 + i for i, r in found.items())
    assert not {r["doc_id"] for r in repeated_passages(docs).collect()} & {*range(5), *range(40, 62)}


def test_a_passage_of_very_many_documents_is_split(spark):
    rng = random.Random(21)
    passage = sentence(rng, 50)
    rows = [(i, passage if i % 3 else f"{sentence(rng, 60)}") for i in range(6000)]
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k, None) for k in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        # More input files than tasks at once, so that a partition can be cut between them.
        found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(16))
        assert {(r["doc_id"], r["start"], r["end"]) for r in found.collect()} == {(i, 0, 50) for i in range(6000) if i % 3}
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_passages_around_frequent_lines_are_found(spark):
    # Made-up texts: one line that many share, with text before it that two share, and a long repetition with a copy.
    rng = random.Random(8)
    line = sentence(rng, 14)
    rows = [f"{sentence(rng, 60)} {line} {sentence(rng, 60)}" for _ in range(150)]
    for _ in range(20):
        before = sentence(rng, 37)
        rows += [f"{sentence(rng, 20)} {before} {line} {sentence(rng, 60)}" for _ in range(2)]
    rows += [" ".join([sentence(rng, 15)] * 40)] * 2
    windows: dict[tuple, set] = {}
    for i, text in enumerate(rows):
        words = text.split()
        for k in range(len(words) - 49):
            windows.setdefault(tuple(words[k:k + 50]), set()).add((i, k))
    shared = {(i, k + j) for at in windows.values() if len({i for i, _ in at}) > 1 for i, k in at for j in range(50)}
    found = repeated_passages(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], k) for r in found for k in range(r["start"], r["end"])} == shared


def test_tokens_equal_the_library(texts, docs):
    codec = Codec(vocabulary())
    rng = random.Random(1)
    odd = ["".join(rng.choice("ab  \n\t.▁é€😀日1_-(){}́ß²<>\0") for _ in range(rng.randrange(12))) for _ in range(300)]
    rows = [*texts.items(), *enumerate(odd, 100)]
    frame = docs.sparkSession.createDataFrame(rows, "doc_id long, text string")
    for r, (_, text) in zip(encode_documents(frame, vocabulary()).orderBy("doc_id").collect(), rows, strict=True):
        ids = codec.library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r["ids"], "<u4").tolist() == ids
        assert r["decoded"] == codec.library.decode(ids)
        assert r["agreed"]


def test_secrets_equal_plain_patterns(spark):
    # All keys here are made up for the test.
    rng = random.Random(2)
    key = "".join(rng.choice("0123456789abcdef") for _ in range(40))
    mixed = "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(43)) + "7a"
    texts = [None, "", f'é token = "{key}" end', "password: token: abcdefgh", "AKIA" + "Q7" * 9, "AKIASHORT", mixed,
             "a_very_long_identifier_of_a_column_in_2024", " ".join([f"secret={key}"] * 400)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    limits = dismissal_limits(frame)
    found = frame.select("doc_id", find_secrets(F.col("text"), limits).alias("s"),
                         redact(F.col("text"), find_secrets(F.col("text"), limits)).alias("r")).orderBy("doc_id").collect()
    for row, text in zip(found, texts):
        plain = [(m.start(), k, m.end()) for k, p in enumerate((ASSIGNED, ACCESS_KEY, HEX_RUN))
                 for m in re.finditer(p, text or "", re.ASCII) if k or len(m[2]) >= 6]
        assert [tuple(s) for s in row["s"] if s["kind"] < 3] == sorted(plain)
    assert [s["kind"] for s in found[6]["s"]] == [3]
    assert not found[7]["s"]
    assert found[2]["r"] == 'é [SECRET]" end'
    assert key not in found[8]["r"] and found[8]["r"].count("[SECRET]") == 400


def test_paths_and_identifiers_are_no_secrets(spark):
    # Paths, names and keys are made up for the test.
    rng = random.Random(8)
    signs = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    parts = ["usr", "lib", "python3", "dist-packages", "numpy", "linalg", "share", "release2", "config", "archive", "reports", "summary"]
    keys = ["".join(rng.choices(signs, k=rng.choice((24, 40, 60)))) for _ in range(2000)]
    others = (["/" + "/".join(rng.sample(parts, 5)) + "/v2" for _ in range(2000)]
              + ["".join(p.title() for p in rng.sample(parts, 4) if "-" not in p) + "Table17" for _ in range(2000)]
              + [f"{rng.choice(parts)}_{rng.choice(parts)}_2024_{rng.randint(10, 99)}_final" for _ in range(2000)])
    frame = spark.createDataFrame([(i, f"see {t} there") for i, t in enumerate(keys + others)], "doc_id long, text string")
    found = {r["doc_id"] for r in frame.filter(F.size(find_secrets(F.col("text"), dismissal_limits(frame))) > 0).collect()}
    right = sum(i < len(keys) for i in found)
    assert right >= 0.8 * len(keys)
    assert len(found) - right <= 0.1 * len(found)
    alone = frame.limit(0).union(spark.createDataFrame([(1, "in /usr/lib/python3/dist-packages/numpy today")], frame.schema))
    assert alone.filter(F.size(find_secrets(F.col("text"), dismissal_limits(alone))) > 0).isEmpty()


def test_benchmark_texts_with_few_edits(spark):
    rng = random.Random(3)
    item = sentence(rng, 40)
    edited = item[:50] + "x" + item[51:120] + item[122:]
    texts = [None, "", f"{sentence(rng, 50)} {item.upper()}  {sentence(rng, 9)}", f"{sentence(rng, 9)} {edited}", sentence(rng, 500), item[:60]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["edits"]) for r in find_benchmark_texts(docs, benchmark).collect()}
    assert got == {(2, 1, 0), (3, 1, 3)}


def test_shards_grow_without_other_moves(spark):
    rows = spark.createDataFrame([(None if i == 5 else i // 2, i) for i in range(4000)], "doc_id long, shard int")
    got = assign_shards(rows, "doc_id", 40).collect()
    assert len(got) == 4000
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 40)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert 0 < sum(r["grown_shard"] == 40 for r in got) < 300


def test_quality_counts_equal_plain_loops(texts, docs):
    for r in judge(docs).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        repeats = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeats), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(words) < 10 or 100 * len(repeats) > 20 * len(words))


def test_languages_of_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 30, "qu" if i % 2 else "sch"), "fr" if i % 2 else "de") for i in range(200)]
    labelled = spark.createDataFrame(rows[:100] + [(900, None, "de"), (901, "text", None)], "doc_id long, text string, lang string")
    asked = spark.createDataFrame([r[:2] for r in rows[100:]] + [(300, None), (301, ""), (302, "12 ...")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in identify_languages(asked, learn_languages(labelled)).collect()}
    assert sum(got[i]["lang_pred"] == lang for i, _, lang in rows[100:]) >= 98
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert {got[i]["lang_pred"] for i in (300, 301, 302)} == {"und"}


def test_other_languages_are_foreign(spark):
    # Made-up words; those of the last texts have other letters or other endings than the learned ones.
    rng = random.Random(9)
    rows = [(i, sentence(rng, 30, "qu" if i % 2 else "sch"), "fr" if i % 2 else "de") for i in range(100)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    strange = ["".join(rng.choice("абвгде ") for _ in range(200)), " ".join("wykz" + w + "jz" for w in sentence(rng, 30).split()), "日本語" * 20]
    asked = spark.createDataFrame([(i, t) for i, t, _ in rows] + list(enumerate(strange, 200)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in identify_languages(asked, learn_languages(labelled)).collect()}
    assert all(got[i]["lang_pred"] == lang and not got[i]["is_foreign"] for i, _, lang in rows)
    # Every text with letters gets one of the learned languages.
    assert all(got[i]["lang_pred"] in ("de", "fr") and got[i]["is_foreign"] for i in range(200, 203))


def test_noise_has_a_high_perplexity(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 600, "the"), "en") for i in range(80)] + [(100, "$%& XX" * 40, "en"), (101, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["kept"] for r in judge_by_perplexity(docs, docs.filter("doc_id < 60")).collect()}
    assert all(got[i] for i in range(80)) and not got[100] and not got[101]


def test_known_words_in_a_wrong_order_have_a_high_perplexity(spark):
    # Made-up sentences; the last texts have the same words, shuffled.  All words begin and end alike.
    rng = random.Random(6)
    phrases = [" ".join(f"pre{w}ing" for w in sentence(rng, 8).split()) for _ in range(60)]
    good = [" ".join(rng.choice(phrases) for _ in range(30)) for _ in range(80)]
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in good[60:]]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + mixed)], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["kept"] for r in judge_by_perplexity(docs, docs.filter("doc_id < 60")).collect()}
    assert all(got[i] for i in range(80)) and not any(got[i] for i in range(80, 100))


def test_perplexity_is_that_of_a_plain_kneser_ney_model(spark):
    rng = random.Random(12)
    texts = {i: sentence(rng, 30) + " the word of the" * (i % 3) for i in range(40)} | {40: "new words", 41: ""}
    trusted = range(25)
    pairs = {i: Counter(zip(["", *t.split()], [*t.split(), ""])) if t else Counter() for i, t in texts.items()}
    n = sum((pairs[i] for i in trusted), Counter())
    before = Counter(v for _, v in n)

    def off(counts):
        n1, n2, n3, n4 = (sum(c == i for c in counts.values()) + 1 for i in range(1, 5))
        y = n1 / (n1 + 2 * n2)
        taken = [min(max(d, 0.05), i - 0.05) for i, d in ((1, 1 - 2 * y * n2 / n1), (2, 2 - 3 * y * n3 / n2), (3, 3 - 4 * y * n4 / n3))]
        return {k: taken[min(c, 3) - 1] for k, c in counts.items()}

    off_pair, off_word = off(n), off(before)
    unknown = sum(off_word.values()) / len(n) / (len(before) + 1)
    total, left = Counter(), Counter()
    for (u, v), c in n.items():
        total[u] += c
        left[u] += off_pair[u, v]
    p = {v: (c - off_word[v]) / len(n) + unknown for v, c in before.items()}

    def perplexity(i):
        def known(gram, has):
            return any(j != i and has(gram, j) for j in trusted)
        score = 0.0
        for (u, v), c in pairs[i].items():
            score += c * math.log(unknown)
            if known(v, lambda w, j: any(w == b for _, b in pairs[j])):
                score += c * math.log(p[v] / unknown * left[v] / total[v])
            if known((u, v), lambda g, j: g in pairs[j]):
                score += c * math.log1p((n[u, v] - off_pair[u, v]) / left[u] / p[v])
        return math.exp(-score / pairs[i].total())

    docs = spark.createDataFrame([(i, t, "en") for i, t in texts.items()], "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["perplexity"] for r in judge_by_perplexity(docs, docs.filter("doc_id < 25")).collect()}
    assert got.pop(41) is None
    assert got == pytest.approx({i: perplexity(i) for i in got}, rel=1e-8) and len(got) == 41


def test_perplexity_takes_little_disk_space(spark, tmp_path):
    # Made-up texts of 60,000 words, rare ones among them.
    rng = random.Random(13)
    names = [f"{rng.getrandbits(40):x}" for _ in range(60_000)]
    rows = [(i, " ".join(names[int(60_000 * rng.random() ** 4)] for _ in range(500)), "en") for i in range(4000)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    folders = [*manager.localDirsString(), checkpoint_dir(spark).removeprefix("file:")]

    def files():
        return {f"{at}/{name}" for folder in folders for at, _, names in os.walk(folder) for name in names}

    def used():
        return sum(os.lstat(name).st_size for name in files() - earlier if os.path.lexists(name))

    earlier, most, ended = files(), [0], threading.Event()

    def watch():
        while not ended.wait(0.1):
            with contextlib.suppress(FileNotFoundError):
                most.append(used())

    watcher = threading.Thread(target=watch)
    watcher.start()
    try:
        assert judge_by_perplexity(docs, docs.filter("doc_id % 3 = 0")).count() == 4000
    finally:
        ended.set()
        watcher.join()
    assert max(most) < sum(len(t) for _, t, _ in rows)


def test_quotations_give_the_reply_order(spark):
    # An invented exchange of mails.
    rows = [(1, 0, "Shall we meet?\nOn Monday"), (1, 1, "> Shall we meet?\nYes"), (1, 2, ">> Shall  we meet?\n> yes\nWhere?"),
            (1, 3, "> On Monday\nNo, Tuesday"), (2, 1, "> Shall we meet?\nHello"), (2, None, None)]
    got = {(r["scope"], r["message"]): r for r in link_quotations(
        spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()}
    assert {k: r["parent"] for k, r in got.items()} == {
        (1, 0): None, (1, 1): 0, (1, 2): 1, (1, 3): 0, (2, 1): None, (2, None): None}
    assert (got[1, 2]["thread"], got[1, 2]["depth"], got[1, 2]["text"]) == (0, 2, "Where?")


def test_recurring_and_nested_quotations(spark):
    # An invented exchange of mails: two write "Thanks", and the mail that 4 answers is missing.
    rows = [(1, 0, "Five boxes came\nThanks"), (1, 1, "Thanks"), (1, 2, "> Thanks\nWelcome"),
            (1, 3, "> Five boxes came\n> Thanks\nGood"), (1, 4, "> All of them?\n>> Five boxes came\nYes")]
    got = link_quotations(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert {r["message"]: r["parent"] for r in got} == {0: None, 1: None, 2: 1, 3: 0, 4: 0}


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    for step in (near_duplicates, repeated_passages, judge, lambda d: encode_documents(d, vocabulary()),
                 lambda d: identify_languages(d, learn_languages(d)), lambda d: judge_by_perplexity(d, d),
                 lambda d: find_benchmark_texts(d, d, item_col="doc_id"), lambda d: assign_shards(d, "doc_id", 3)):
        assert step(none).count() == 0


def test_vocabulary_folder_is_a_parameter():
    assert vocabulary(os.environ["TOKENIZER_DIR"]) == vocabulary()


def test_a_repeated_row_has_the_perplexity_of_one(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 40), "de") for i in range(60)]
    good = spark.createDataFrame([(i,) for i in range(50)], "doc_id long")
    once = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    twice = spark.createDataFrame([*rows, rows[55]], "doc_id long, text string, lang string")
    alone = {r["doc_id"]: r["perplexity"] for r in judge_by_perplexity(once, good).collect()}
    repeated = [r["perplexity"] for r in judge_by_perplexity(twice, good).collect() if r["doc_id"] == 55]
    assert repeated == pytest.approx([alone[55]] * 2)


def test_redaction_masks_what_the_spans_cover(spark):
    """Made-up spans that touch, overlap or enclose each other, also in a text with very many."""
    rng = random.Random(10)
    rows = []
    for i in range(60):
        text = "".join(rng.choice("abé語 ") for _ in range(rng.randint(0, 60)))
        cuts = sorted(sorted(rng.sample(range(len(text) + 1), 2)) for _ in range(rng.randint(0, 8))) if text else []
        rows.append((i, text, [(s, 3, e) for s, e in cuts]))
    rows.append((60, "é secret" * 100_000, [(8 * i + 2, 0, 8 * i + 8) for i in range(100_000)]))
    table = spark.createDataFrame(rows, "id int, text string, spans array<struct<start: int, kind: int, end: int>>")
    found = {r["id"]: r["masked"] for r in table.select("id", redact(F.col("text"), F.col("spans"), "#").alias("masked")).collect()}
    for i, text, spans in rows:
        out, last = "", -1
        for start, _, end in spans:
            if start > last:
                out += text[max(last, 0):start] + "#"
            last = max(last, end)
        assert found[i] == out + text[max(last, 0):], i
