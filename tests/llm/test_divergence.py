"""Divergence of sources against plain loops over all terms and pairs of sources."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from lotwise.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term int, value string, rank int"
TERMS = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: c + 32 for c in range(65, 91)})


def compared(docs, min_docs, top):
    used, have, every = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        found = [t.translate(LOWER) for t in TERMS.findall(text or "")]
        used[lang or "", source or ""].update(found)
        have[lang or ""].update(set(found))
        every[lang or ""].update(found)
    out = set()
    for lang, docs_with in have.items():
        known = [t for t, n in docs_with.items() if n >= min_docs]

        def chances(count):
            total = sum(count[t] for t in known) + len(known)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in known}

        whole = chances(every[lang])
        sources = {s: chances(c) for (of, s), c in used.items() if of == lang}
        for s, p in sources.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in known), o.encode()) for o, q in sources.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in known if used[lang, s][t] and p[t] > whole[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(rows)}
    return out


@pytest.fixture(scope="module")
def docs():
    """Made-up documents of uneven sources, with null, empty and long texts."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéß語") for _ in range(rng.randint(1, 4))) for _ in range(400)]
    rows = [(" ".join(rng.choice(words[: rng.choice([5, 50, 400])]) for _ in range(rng.randint(0, 80))), rng.choice(["en", "de", None]),
             rng.choice(["a", "a", "a", "b", "É", "", None])) for _ in range(400)]
    rows += [rows[0]] * 5 + [(None, "en", "silent"), ("", "fr", "only"), ("?! 12", "fr", "digits"), ("A_b-C\x00d " * 30_000, "en", "b"), (None, None, None)]
    return rows


@pytest.mark.parametrize("held", [100, 300_000])
def test_divergence_equals_plain_loops(spark, docs, held, monkeypatch):
    monkeypatch.setattr(divergence, "HELD", held)
    table = spark.createDataFrame([(i, *r, 1, "x", 2) for i, r in enumerate(docs)], SCHEMA).repartition(3)
    found = [tuple(r) for r in divergence.source_divergence(table, 3, 20).collect()]
    assert len(found) == len(set(found))
    assert set(found) == compared(docs, 3, 20)


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.source_divergence(spark.createDataFrame([], SCHEMA)).collect() == []
