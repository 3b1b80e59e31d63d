"""Jobs that apply each text-preparation step to a folder of source tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotwise.llm.decontamination import find_benchmark_texts
from lotwise.llm.divergence import source_divergence
from lotwise.llm.language_id import identify_languages, learn_languages
from lotwise.llm.language_model import judge_by_perplexity
from lotwise.llm.mixing import mix_sources
from lotwise.llm.near_duplicates import near_duplicates
from lotwise.llm.quality_votes import judge
from lotwise.llm.repeated_passages import repeated_passages
from lotwise.llm.secrets import KINDS, dismissal_limits, find_secrets
from lotwise.llm.sentencepiece_codec import encode_documents
from lotwise.llm.sharding import assign_shards

SHARDS = 40


def _documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def vocabulary(folder: str | None = None) -> bytes:
    """The merge-type SentencePiece vocabulary in ``folder`` (default: $TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark text, with the text and its edits."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return find_benchmark_texts(_documents(spark, source_dir), benchmark)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    coded = encode_documents(_documents(spark, source_dir), vocabulary())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "agreed")


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document as kind:start:end, with counts of the named patterns."""
    docs = _documents(spark, source_dir)
    found = docs.select("doc_id", F.explode(F.array(find_secrets(F.col("text"), dismissal_limits(docs)))).alias("spans"))

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    named = F.filter("spans", lambda s: s["kind"] < 3)
    return found.select("doc_id", *map(count, range(3)), F.sha2(_listed(named), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def shared_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return repeated_passages(_documents(spark, source_dir))


def perplexity_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good."""
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    return judge_by_perplexity(_documents(spark, source_dir), labels.filter("quality = 1"))


def shard_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and place of every document, now and with one more shard."""
    docs = _documents(spark, source_dir).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(docs, "doc_id", SHARDS)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text counts and quality verdict of every document."""
    return judge(_documents(spark, source_dir))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training."""
    docs = _documents(spark, source_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, learn_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "is_foreign")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of every document by near-duplicate links."""
    return near_duplicates(_documents(spark, source_dir))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of half again as many words as there are takes from every document.

    The sources, in order of their names, weigh 5, 2 and 1 in turn; none gives
    more than twice its words.
    """
    docs = _documents(spark, source_dir)
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source")))
    weights = docs.select("source").distinct().select("source", F.element_at(F.array(*map(F.lit, (5, 2, 1))), (place - 1) % 3 + 1).alias("weight"))
    mixed = mix_sources(docs, weights, F.regexp_count("text", F.lit(r"[^ \t-\r]+")), share=1.5, max_epochs=2.0)
    return mixed.select("doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("repetitions")).alias("taken"))


def source_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return source_divergence(_documents(spark, source_dir))
