"""Quality filtering by weak supervision.

Each rule votes that a document is good or bad, or abstains.  Expectation
maximisation over the vote patterns of all documents estimates how often each
rule is right, and a document's posterior probability of being good replaces
a filter that every rule must pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.columns import SPACES, let, words
from lotwise.session import materialize

SYMBOLS = "#*$%&|<>"
WINDOW = 5
SHORTEST = 10
ROUNDS = 25
PRIOR_DOCS = 20.0
GOOD, BAD, ABSTAIN = 0, 1, 2

#: Per rule the measure up to which it votes good (None: never) and from which
#: it votes bad; otherwise it abstains.  Every kind of bad text meets two rules
#: at least, since agreement is what shows a rule to be right.
RULES = {
    "symbols": (None, 0.05),
    "words_with_symbols": (None, 0.3),
    "repeated_lines": (None, 0.3),
    "repeated_words": (None, 0.2),
    "capitals": (None, 0.4),
    "exclamations": (None, 0.2),
    "word_length": (12.0, 25.0),
    "other_characters": (0.12, 0.25),
}


def _repeat_words(text_words: Column) -> Column:
    """Number of words inside windows of five words that the text has twice or more."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(placed, lambda p: F.filter(p, lambda x, i: (
            F.get(p, i - 1)["h"].eqNullSafe(x["h"]) | F.get(p, i + 1)["h"].eqNullSafe(x["h"]))))
        starts = F.array_sort(F.transform(again, lambda x: x["i"]))
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(starts, none, lambda a, i: F.struct(
            (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n"), (i + WINDOW).alias("end")),
            lambda a: a["n"])

    hashes = F.when(F.size(text_words) >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(text_words) - WINDOW),
        lambda i: F.xxhash64(*[F.get(text_words, i + k) for k in range(WINDOW)])))
    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over every whole text, one row per row of ``docs``.

    ``n_words`` and ``word_chars`` count words and the characters in them,
    ``n_symbols`` characters of ``#*$%&|<>``, ``n_dup_lines`` lines with a word
    that equal an earlier line, and ``n_repeat_words`` words inside five-word
    windows found twice or more.  A null text has no words.
    """
    text = F.col("text")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    # Most characters are small letters; the others are counted in what is left without them.
    of_rest = let(F.regexp_replace(text, r"\p{Ll}+", ""), lambda rest: F.struct(
        (F.length(text) - _count(rest, SPACES)).alias("chars"), _count(rest, SYMBOLS).alias("symbols"),
        _count(rest, "!").alias("marks"), F.regexp_count(rest, F.lit(r"\p{Lu}")).alias("capitals"),
        F.regexp_count(rest, F.lit(r"[^\p{L} \t-\r]")).alias("others")))
    return texts.select(
        "doc_id", of_rest.alias("characters"),
        let(words(text), lambda w: F.struct(F.size(w).alias("n"), _repeat_words(w).alias("repeats"))).alias("words"),
        let(lines, lambda x: F.struct(
            F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("repeats"))).alias("lines"))


def vote(measured: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and the rules' ``votes`` from the rows of :func:`measure`.

    ``base_failed`` marks texts of fewer than ten words or with over a fifth
    of their words in repeated windows.  A rule whose measure has nothing to
    count votes good.
    """
    n, chars, repeats = F.col("words.n"), F.col("characters.chars"), F.col("words.repeats")
    symbols, others = F.col("characters.symbols"), F.col("characters.others")

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))

    measures = {
        "symbols": share(symbols, chars),
        "words_with_symbols": share(symbols, n),
        "repeated_lines": share(F.col("lines.repeats"), F.col("lines.n")),
        "repeated_words": share(repeats, n),
        "capitals": share(F.col("characters.capitals"), chars - others),
        "exclamations": share(F.col("characters.marks"), n),
        "word_length": share(chars, n),
        "other_characters": share(others, chars),
    }
    counts = {"n_words": n, "word_chars": chars, "n_symbols": symbols,
              "n_dup_lines": F.col("lines.repeats"), "n_repeat_words": repeats}
    return measured.select(
        "doc_id", *[c.cast("long").alias(name) for name, c in counts.items()],
        ((n < SHORTEST) | (100 * repeats.cast("long") > 20 * n)).alias("base_failed"),
        F.array(*[F.when(measures[r] >= bad, BAD).when(measures[r] <= F.lit(good), GOOD).otherwise(ABSTAIN)
                  for r, (good, bad) in RULES.items()]).alias("votes"))


def _posterior(votes: Column, model: Column) -> Column:
    """Probability that a document with these votes is good."""
    evidence = F.zip_with(votes, model["rules"], lambda v, r: F.ln(F.get(r["good"], v) / F.get(r["bad"], v)))
    return 1 / (1 + F.exp(-F.aggregate(evidence, model["prior"], lambda a, x: a + x)))


def estimate_rules(votes: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """One row ``model`` with the rules' accuracies, estimated from ``votes``.

    The model holds the log odds of a good document (``prior``) and for each
    rule its chances to vote good, vote bad or abstain on ``good`` and on
    ``bad`` documents.  Documents are first counted by vote pattern, of which
    there are at most 3 to the number of rules, so expectation maximisation
    runs over a small array however many documents there are.  The starting
    values also count as a few documents, so a rule without votes keeps them,
    and a bad vote stays at most half as likely on good documents as on bad
    ones, which keeps the meaning of the two classes.
    """
    patterns = (votes.groupBy("votes").agg(F.count(F.lit(1)).cast("double").alias("n"))
                .agg(F.array_sort(F.collect_list(F.struct("votes", "n"))).alias("patterns")))
    first = {"good": (0.9, 0.02, 0.08), "bad": (0.5, 0.3, 0.2)}

    def chances(seen: Column, rule: Column, of: str) -> Column:
        weight = F.aggregate(seen, F.lit(PRIOR_DOCS), lambda a, x: a + x[of])

        def cast(v: int) -> Column:
            return F.aggregate(seen, F.lit(PRIOR_DOCS * first[of][v]), lambda a, x: a + F.when(
                F.get(x["votes"], rule) == v, x[of]).otherwise(0.0))

        return F.array(*[cast(v) / weight for v in (GOOD, BAD, ABSTAIN)])

    def ordered(good: Column, bad: Column) -> Column:
        most = F.least(F.get(good, F.lit(BAD)), F.get(bad, F.lit(BAD)) / 2)
        return F.struct(F.array(F.get(good, F.lit(GOOD)), most, F.get(good, F.lit(ABSTAIN))).alias("good"),
                        bad.alias("bad"))

    def step(model: Column, _: Column) -> Column:
        seen = F.transform(F.col("patterns"), lambda p: let(_posterior(p["votes"], model), lambda q: F.struct(
            p["votes"].alias("votes"), (p["n"] * q).alias("good"), (p["n"] * (1 - q)).alias("bad"))))
        return let(seen, lambda s: F.struct(
            F.ln(F.aggregate(s, F.lit(1.0), lambda a, x: a + x["good"])
                 / F.aggregate(s, F.lit(1.0), lambda a, x: a + x["bad"])).alias("prior"),
            F.transform(F.sequence(F.lit(0), F.lit(len(RULES) - 1)),
                        lambda j: ordered(chances(s, j, "good"), chances(s, j, "bad"))).alias("rules")))

    start = F.struct(F.lit(2.0).alias("prior"), F.array_repeat(F.struct(*[
        F.array(*[F.lit(x) for x in row]).alias(of) for of, row in first.items()]), len(RULES)).alias("rules"))
    return patterns.select(F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, step).alias("model"))


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5) -> DataFrame:
    """Quality verdict on every document.

    Returns the counts of :func:`vote`, ``quality`` (posterior probability
    of being good) and ``kept``: not ``base_failed`` and ``quality`` of at
    least ``least``.  The texts are read once; their counts are written to the
    shared checkpoint folder for the estimation and the verdicts.
    """
    voted = vote(materialize(measure(docs, id_col, text_col)))
    found = estimate_rules(voted).first()["model"]
    model = F.struct(F.lit(found["prior"]).alias("prior"), F.array(*[
        F.struct(*[F.array(*[F.lit(x) for x in r[of]]).alias(of) for of in ("good", "bad")])
        for r in found["rules"]]).alias("rules"))
    return (voted.withColumn("quality", _posterior(F.col("votes"), model))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= least)).drop("votes"))
