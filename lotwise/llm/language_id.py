"""Language identification by known words, with backoff to character n-grams.

A word that the model knows is scored by its log frequency in each language.
An unseen word falls back to its character n-grams, from the longest to ever
shorter ones until some are known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.batches import parts

UNDETERMINED = "und"
LONGEST = 5
#: A text is foreign to the model if it has at least so many letters in strange
#: words, and less than this share of its letters in familiar ones.
STRANGE, FAMILIAR = 20, 0.5


class LanguageModel:
    """Scores words by language from counts of words and character n-grams.

    ``counts`` has a row for each n-gram and word: its ``length`` (0 for words), the
    ``entry`` and how often each language has it.  An entry's scores are its log
    frequencies relative to the mean language.
    """

    def __init__(self, languages: list[str], counts: pa.Table):
        self.languages = languages
        self.rows: dict[int, dict[str, int]] = {}
        # Row 0 is for words of which nothing is known.
        scores, size = [np.zeros((1, len(languages)))], 1
        for length in pc.unique(counts.column("length")).to_pylist():
            table = counts.filter(pc.equal(counts.column("length"), length))
            seen = np.column_stack([c.to_numpy() for c in table.columns[2:]]) + 0.5
            logs = np.log(seen / seen.sum(0))
            scores.append(logs - logs.mean(1, keepdims=True))
            self.rows[length] = dict(zip(table.column("entry").to_pylist(), range(size, size + len(table))))
            size += len(table)
        self.scores = np.vstack(scores)

    def _entries(self, letters: str) -> tuple[list[int], bool]:
        """Rows of the word or, if it is unseen, of its longest known n-grams,
        and whether it is familiar: known itself or by n-grams of full length."""
        row = self.rows.get(0, {}).get(letters)
        if row is not None:
            return [row], True
        marked = f" {letters} "
        for length in range(LONGEST, 0, -1):
            table = self.rows.get(length, {})
            known = [table[g] for i in range(len(marked) - length + 1) if (g := marked[i:i + length]) in table]
            if known:
                return known, length == LONGEST
        return [0], False

    def score_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each word's letters, and three columns: whether it has any,
        how many, and how many if the word is familiar."""
        found, sizes, lengths, known = [], [], [], []
        for word in words:
            letters = word.lower()
            if not letters.isalpha():
                letters = "".join(filter(str.isalpha, letters))
            entries, familiar = self._entries(letters) if letters else ([0], False)
            found += entries
            sizes.append(len(entries))
            lengths.append(len(letters))
            known.append(familiar)
        count, letters = np.array(sizes, np.int64), np.array(lengths, np.int64)
        sums = np.add.reduceat(self.scores[found], np.cumsum(count) - count)
        return sums / count[:, None], np.column_stack([letters > 0, letters, letters * np.array(known, bool)])

    def predict(self, texts: pa.StringArray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language and score of each text, and whether it is foreign to the model.
        The score is the mean share of the language in the text's words.  Texts
        without letters are undetermined."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        numbers = words.flatten().dictionary_encode()
        scores, worded = self.score_words(numbers.dictionary.to_pylist())
        shares = np.exp(scores) / np.exp(scores).sum(1, keepdims=True) * worded[:, :1]
        sums = np.zeros((len(texts), 2 * len(self.languages) + 3))
        rows = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
        of_word = np.hstack([scores, shares, worded])[numbers.indices.to_numpy()]
        if len(rows):
            starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
            sums[rows[starts]] = np.add.reduceat(of_word, starts)
        best = sums[:, :len(self.languages)].argmax(1)
        worded, letters, familiar = sums[:, -3:].T
        told = letters > 0
        foreign = (letters - familiar >= STRANGE) & (familiar < FAMILIAR * letters)
        share = sums[np.arange(len(texts)), len(self.languages) + best] / np.maximum(worded, 1)
        return [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, told)], share * told, foreign


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    documents: int = 500) -> LanguageModel | None:
    """Fit a model to labelled texts; None without any.

    The fit takes about ``documents`` texts of each language, chosen by a hash
    of the text, so the model's size doesn't follow the data's.  It keeps all their
    words and n-grams.  Rows with a null text or language are left out.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return None
    chances = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, documents / n))])
    taken = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * chances[F.col("lang")])
    words = (taken.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))).alias("word"))
             .groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n")))
    marked = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    grams = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(LONGEST)), lambda k: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(marked) - k + 1, F.lit(1))),
        lambda i: F.struct(k.alias("length"), F.substring(marked, i, k).alias("entry")))))
    counted = (words.select("lang", "n", F.explode(grams).alias("g")).groupBy("lang", "g.length", "g.entry")
               .agg(F.sum("n").alias("n"))
               .union(words.select("lang", F.lit(0), "word", "n")))
    languages = sorted(sizes)
    times = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"times{i}") for i, lang in enumerate(languages)]
    return LanguageModel(languages, counted.groupBy("length", "entry").agg(*times).toArrow())


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``is_foreign`` for every row of ``docs``.

    Only the text counts.  ``und`` with score 0 marks texts that are null or have
    no letter, and all texts if there is no model.  Others get the most likely of
    the learned languages; ``is_foreign`` tells that the text is probably in none.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if model is None:
        return rows.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.lit(False).alias("is_foreign"))
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                found, scores, foreign = shared.value.predict(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.string()), pa.array(scores), pa.array(foreign)],
                                                 ["doc_id", "lang_pred", "score", "is_foreign"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, is_foreign boolean")
