"""Preparation of a training corpus: from raw documents to tokens.

Each stage takes ``(spark, docs, sf_dir)`` and works on what the one before
kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.decontamination import find_benchmark_texts
from lotwise.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from lotwise.llm.near_duplicates import near_duplicates
from lotwise.llm.queries import vocabulary
from lotwise.llm.secrets import dismissal_limits, find_secrets, redact
from lotwise.llm.sentencepiece_codec import encode_documents
from lotwise.session import materialize


def _small_batches(spark: SparkSession) -> None:
    """Send texts to Python a thousand at a time, as they may be long; both sides hold whole batches."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(setting, min(1000, int(spark.conf.get(setting))))


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``, which are written first, so
    that their size is known when the join is planned."""
    return docs.join(materialize(dropped.select("doc_id").distinct()), "doc_id", "left_anti").select(*docs.columns)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without words or in none of the languages of the corpus."""
    _small_batches(spark)
    found = identify_languages(docs, learn_languages(docs))
    return _without(docs, found.filter((F.col("lang_pred") == UNDETERMINED) | F.col("is_foreign")))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, and one row of repeated ids."""
    _small_batches(spark)
    found = materialize(near_duplicates(docs))
    repeated = materialize(found.filter("kept").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("doc_id"))
    single = _without(docs, found.filter(~F.col("kept")).select("doc_id").union(repeated))
    return single.unionByName(docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark text."""
    _small_batches(spark)
    return _without(docs, find_benchmark_texts(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the secrets in every text; no document goes."""
    masked = redact(F.col("text"), find_secrets(F.col("text"), dismissal_limits(docs)))
    out = docs.withColumn("text", masked)
    return out.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def tokenisation(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text (little-endian 32-bit integers) and the text decoded from them."""
    _small_batches(spark)
    coded = encode_documents(docs, vocabulary())
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                        F.col("decoded").alias("text"))


STAGES = [
    ("language ID", language_id),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("secret redaction", secret_redaction),
    ("SentencePiece tokens", tokenisation),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
