"""Each corpus operator applied to the tables of a folder.

The learned operators hold out a fixed part of the documents, told by a checksum of their ids, so that their
accuracy can be measured on texts that they did not learn from.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arflow.llm import contamination, language, mixing, nearest, quality, repeats, simhash, tokens, toxicity, whitening
from arflow.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """One of ``folds`` parts of the corpus, told by the checksum of the id's text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from learning."""
    docs = table(spark, folder, "documents")
    model = language.train(docs.where(fold("doc_id", 4) != 2))
    found = language.identify(docs, model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return quality.judge(table(spark, folder, "documents")).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near copies that it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def benchmark_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text, and whether that makes it contaminated."""
    found = contamination.find_quotes(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        F.expr("n_hit > 0 AND 20 * n_hit >= n_words").alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones hold, as a checksum."""
    found = repeats.remove_repeats(table(spark, folder, "documents"), summary=lambda kept: F.sha2(kept, 256))
    return found.withColumnRenamed("kept", "kept_sha256")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token file and read back where each one lies."""
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokens.write_tokens(table(spark, folder, "documents"), path, vocabulary)
    return tokens.read_documents(spark, path)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; a fifth of the labels is held out from learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(fold("doc_id", 5) != 0).select("doc_id", "toxic")
    model = toxicity.train(docs.where(fold("doc_id", 5) != 0).join(labels, "doc_id", "left"))
    found = toxicity.score(docs, model)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more, in a random order."""
    return mixing.mix(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    rows = table(spark, folder, "embeddings")
    return nearest.nearest(rows, rows.where("vec_id % 20 = 0"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's coordinates on the 16 main components, of unit variance; a deviation beyond 64 bits is null."""
    found = whitening.whiten(table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
