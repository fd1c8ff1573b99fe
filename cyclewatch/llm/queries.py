"""The corpus operators over stored tables, each with its production settings.

Every function takes ``(spark, tables_dir)``, reads whole tables and returns one
row per document, conversation or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch.llm import (byte_bpe, exact_dedup, jaccard_join, language_model, nn_descent,
                            packing, pseudonyms, repeated_passages, sharding, toxicity)
from cyclewatch.llm.token_bytes import read_ranks, tokenizer_file
from cyclewatch.session import run_dir
from cyclewatch.sources.tables import table_path

TOXIC_FROM = 0.3
#: The session setting that holds the secret of the pseudonyms, and its value for trials.
KEY_SETTING, TRIAL_KEY = "spark.cyclewatch.pseudonymKey", "set your own secret"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the smallest id of the near copies it belongs to."""
    return jaccard_join.near_duplicates(documents(spark, tables_dir))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes of every document."""
    docs = documents(spark, tables_dir)
    bpe = byte_bpe.send_bpe(docs, read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return byte_bpe.decode(byte_bpe.encode(docs, bpe), bpe).select(
        "doc_id", F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, personal data replaced by linkable pseudonyms."""
    return pseudonyms.pseudonymise(documents(spark, tables_dir),
                                   spark.conf.get(KEY_SETTING, TRIAL_KEY))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability and perplexity of every document under a model of all of them."""
    docs = documents(spark, tables_dir)
    return language_model.score_documents(docs, language_model.fit_window_model(docs))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every embedding, its links and the smallest id of its near copies."""
    return nn_descent.near_duplicate_vectors(spark.read.parquet(table_path(tables_dir, "embeddings")))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return repeated_passages.remove_repeated_passages(documents(spark, tables_dir)).drop("kept")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the one that stays of those with its text."""
    return exact_dedup.exact_duplicates(documents(spark, tables_dir))


def held_out(doc_id: str) -> F.Column:
    """A quarter of all ids, whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out for checking."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~held_out("doc_id"))
    scores = toxicity.score_toxicity(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"),
                                     toxicity.fit_toxicity(docs, labels))
    return scores.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 2048."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.pack(packing.token_pieces(documents(spark, tables_dir), ranks))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, read back from the shuffled shards as written."""
    written = sharding.write_shards(
        sharding.shuffle_into_shards(documents(spark, tables_dir).select("doc_id", "text")),
        run_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select("doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"),
                          "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
