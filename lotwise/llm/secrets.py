"""Scan of whole texts for secrets.

Three patterns find named secrets, access keys and long hexadecimal runs.
Other long tokens are put through a battery of randomness tests: how evenly
they use the alphabet of their encoding, their runs, and the correlation of
neighbouring characters.  A generated key passes, while file paths, identifiers,
counters and encoded text fail.  Which failures count is decided over all tokens
of the corpus, separately for each length.  It limits both the share of keys
among the tokens dismissed and the share of other tokens among those reported.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.columns import let, running, running_totals

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

DIGITS, SMALL, LARGE = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Encodings by the pattern of a whole token, narrowest first, with their alphabets.
ENCODINGS = {
    "[0-9a-f]+": DIGITS + SMALL[:6],
    "[0-9A-F]+": DIGITS + LARGE[:6],
    "[A-Z2-7]+": LARGE + DIGITS[2:8],
    "[a-z0-9]+": DIGITS + SMALL,
    "[A-Z0-9]+": DIGITS + LARGE,
    "[A-Za-z0-9]+": DIGITS + LARGE + SMALL,
    ".+": LARGE + SMALL + DIGITS + "+/",
}

#: The four tests of randomness overlap.  On generated keys of 24 to 60 characters
#: their least p-value is spread like that of so many independent tests.
TESTS = 3.3

#: P-values are rounded up to a hundredth of a power of ten, down to 1e-12.
STEPS, LOWEST = 100, -12


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost, non-overlapping matches as (start, kind, end, token) in code points."""

    def placed(found: Column) -> Column:
        gaps = F.split(text, pattern)
        lengths = F.zip_with(F.slice(gaps, 1, F.size(found)), found, lambda g, m: F.length(g) + F.length(m))
        return F.zip_with(F.arrays_zip(running_totals(lengths).alias("before"), gaps.alias("gap")), found,
                          lambda at, m: let(at["before"] + F.length(at["gap"]), lambda start: F.struct(
                              start.alias("start"), F.lit(kind).alias("kind"),
                              (start + F.length(m)).alias("end"), m.alias("token"))))

    none = F.array().cast("array<struct<start:int,kind:int,end:int,token:string>>")
    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) == 0, none).otherwise(F.filter(placed(found), lambda s: s["token"].isNotNull())))


def _upper_tail(value: Column) -> Column:
    """Chance that a standard normal value exceeds ``value`` (absolute error below 0.0002)."""
    return let(value, lambda z: 1 / (1 + F.exp(F.least(1.5976 * z + 0.070565 * z * z * z, F.lit(600.0)))))


def randomness(token: Column) -> Column:
    """P-value of the battery: how surprising the token is for random characters.

    The encoding is the narrowest of ``ENCODINGS`` that holds the token.  The
    tests are chi-squared for even use of the alphabet, by character and by
    class (small letters, capitals, others), the number of runs above and below
    its middle, and the correlation of neighbours.  The result is how rarely
    the least of the four p-values is as low, so keys spread evenly from 0 to 1.
    """
    alphabet = F.coalesce(*[F.when(token.rlike(f"^{p}$"), F.lit(a)) for p, a in ENCODINGS.items()])
    small, large = (F.regexp_count(token, F.lit(p)).cast("double") for p in ("[a-z]", "[A-Z]"))

    def add(parts: Column) -> Column:
        return F.aggregate(parts, F.lit(0.0), lambda s, x: s + x)

    def tests(t: Column) -> Column:
        """``t``: alphabet ``size``, character ``values``, their number ``n``, how many are ``high``, ``mean``."""
        n, v, free = t["n"], t["values"], t["size"] - 1
        after = F.slice(v, 2, F.size(v))
        squares = add(F.transform(F.array_distinct(v), lambda x: F.pow(F.size(F.filter(v, lambda y: y == x)), 2.0)))

        def surprise(chi_squared: Column, freedom: Column) -> Column:
            """A chi-squared value as a standard normal one."""
            return let(2 / (9 * freedom), lambda spread: (F.pow(chi_squared / freedom, 1 / 3) - 1 + spread) / F.sqrt(spread))

        uneven = surprise(t["size"] / n * squares - n, free)
        classes = F.filter(t["classes"], lambda c: c["size"] > 0)
        of_class = surprise(add(F.transform(classes, lambda c: let(
            n * c["size"] / t["size"], lambda e: F.pow(c["n"] - e, 2.0) / e))), F.size(classes) - 1.0)
        runs = 1 + add(F.zip_with(v, after, lambda x, y: F.coalesce(
            ((x >= t["size"] / 2) != (y >= t["size"] / 2)).cast("double"), F.lit(0.0))))
        run = let(2 * t["high"] * (n - t["high"]) / n, lambda e: F.when(e > 1, F.abs(
            runs - e - 1) / F.sqrt(e * (e - 1) / (n - 1))).otherwise(F.sqrt(n)))
        around = add(F.transform(v, lambda x: F.pow(x - t["mean"], 2.0)))
        beside = add(F.zip_with(v, after, lambda x, y: F.coalesce(
            (x - t["mean"]) * (y - t["mean"]), F.lit(0.0))))
        serial = let(around, lambda a: F.when(a > 0, F.abs(beside / a + 1 / n) * F.sqrt(n)).otherwise(F.sqrt(n)))
        least = F.least(F.lit(1.0), _upper_tail(uneven), _upper_tail(of_class), 2 * _upper_tail(run), 2 * _upper_tail(serial))
        return 1 - F.pow(1 - F.greatest(least, F.lit(10.0 ** LOWEST)), TESTS)

    def measured(a: Column) -> Column:
        values = F.transform(F.split(F.translate(token, "-_", "+/"), ""), lambda c: F.instr(a, c) - 1.0)
        sizes = [F.regexp_count(a, F.lit(p)).cast("double") for p in ("[a-z]", "[A-Z]", "[^a-zA-Z]")]
        classes = F.array(*[F.struct(size.alias("size"), n.alias("n")) for size, n in zip(
            sizes, (small, large, F.length(token) - small - large))])
        return let(values, lambda v: F.struct(
            classes.alias("classes"),
            F.length(a).cast("double").alias("size"), v.alias("values"), F.size(v).cast("double").alias("n"),
            add(F.transform(v, lambda x: (x >= F.length(a) / 2).cast("double"))).alias("high"),
            (add(v) / F.size(v)).alias("mean")))

    return let(let(alphabet, measured), tests)


def _tested(text: Column) -> Column:
    """Tokens with letters and digits, their length class and rounded p-value."""
    mixed = F.filter(_spans(text, TOKEN, 3), lambda s: s["token"].rlike("[0-9]") & s["token"].rlike("[A-Za-z]"))
    return F.transform(mixed, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), F.xxhash64(s["token"]).alias("token"),
        F.floor(F.log2((s["end"] - s["start"]).cast("double"))).cast("int").alias("length"),
        F.greatest(F.ceil(STEPS * F.log10(randomness(s["token"]))), F.lit(LOWEST * STEPS)).cast("int").alias("p")))


def dismissal_limits(docs: DataFrame, text_col: str = "text", share: float = 0.01, false_share: float = 0.05) -> dict[int, int]:
    """Per length class, the rounded p-value up to which a token isn't random.

    The step-up rule of Benjamini and Hochberg over all different tokens of a
    class keeps the expected share of keys among dismissed tokens at ``share``.
    The limit is raised as long as more than ``false_share`` of the tokens above
    it would be something else.  That is estimated from the upper half of the
    p-values: keys have as many in the lower half, all others only there.

    Tokens are first counted by class and rounded p-value, so the ranking runs
    over a small table.  A class (lengths from a power of two to the next)
    without dismissals is missing from the result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counts = (docs.select(F.explode(_tested(text)).alias("t")).groupBy("t.length", "t.p")
              .agg(F.count_distinct("t.token").alias("n")))
    chance, of_class = F.pow(F.lit(10.0), F.col("p") / STEPS), Window.partitionBy("length")
    ranked = (counts.withColumn("chance", chance).withColumn("rank", F.sum("n").over(of_class.orderBy("p")))
              .withColumn("all", F.sum("n").over(of_class))
              .withColumn("keys", 2.0 * (1 + F.sum(F.when(F.col("chance") > 0.5, F.col("n")).otherwise(0)).over(of_class))))

    def too_many(above: Column, keys: Column) -> Column:
        return above - keys > false_share * above

    # A limit is too low if too many others are left above the one before it.
    before = F.col("rank") - F.col("n")
    last = F.lag("chance", 1, 0.0).over(of_class.orderBy("p"))
    limits = (ranked.withColumn("raised", too_many(F.col("all") - before, F.col("keys") * (1 - last)))
              .filter((F.col("chance") <= share * F.col("rank") / F.col("all")) | (F.col("raised") & (F.col("chance") <= 0.5)))
              .groupBy("length").agg(F.max("p").alias("p")))
    return {row["length"]: row["p"] for row in limits.collect()}


def find_secrets(text: Column, limits: dict[int, int]) -> Column:
    """All secrets of a text as an array of (start, kind, end), in that order.

    ``kind`` is an index of ``KINDS``; positions are code points, the end
    exclusive.  A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    named = F.filter(_spans(text, ASSIGNED, 0), lambda s: F.length(F.regexp_extract(s["token"], ASSIGNED, 2)) >= 6)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.lit(None)
    random = F.filter(_tested(text), lambda t: F.coalesce(
        t["p"] > (limit[t["length"]] if limits else limit.cast("int")), F.lit(True)))

    def plain(found: Column) -> Column:
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                     s["end"].alias("end")))

    return F.array_sort(F.concat(plain(named), plain(_spans(text, ACCESS_KEY, 1)),
                                 plain(_spans(text, HEX_RUN, 2)), plain(random)))


def redact(text: Column, spans: Column, mask: str = "[SECRET]", block: int = 256) -> Column:
    """``text`` with every stretch covered by ``spans`` replaced by ``mask``.

    ``spans`` are ordered by their start.  A span opens a new mask if it starts
    after the greatest end so far.  Finding a position takes a walk through the
    text, so the text is first cut into parts of ``block`` spans each.
    """
    def cut(all_spans: Column) -> Column:
        def part(of: Column) -> Column:
            begin = F.greatest(of[0]["before"], F.lit(0))
            end = F.array_max(F.transform(of, lambda s: F.greatest(s["before"], s["end"])))
            return let(F.struct(begin.alias("at"), F.substring(text, begin + 1, end - begin).alias("text")), lambda own: F.array_join(F.transform(
                F.filter(of, lambda s: s["start"] > s["before"]), lambda s: F.concat(
                    F.substring(own["text"], F.greatest(s["before"], F.lit(0)) - own["at"] + 1, s["start"] - F.greatest(s["before"], F.lit(0))),
                    F.lit(mask))), ""))

        parts = F.transform(F.sequence(F.lit(1), F.size(all_spans), F.lit(block)), lambda i: part(F.slice(all_spans, i, block)))
        return F.concat(F.array_join(parts, ""), F.substring(text, F.array_max(F.transform(all_spans, lambda s: s["end"])) + 1, F.length(text)))

    def placed(found: Column) -> Column:
        before = running(F.transform(found, lambda s: s["end"]), -1, lambda a, x: F.greatest(a, x))
        return let(F.zip_with(found, before, lambda s, b: F.struct(s["start"].alias("start"), s["end"].alias("end"), b.alias("before"))), cut)

    return F.when(F.size(spans) == 0, text).otherwise(let(spans, placed))
