"""From raw documents to packed training sequences, one stored stage after another.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclewatch.llm import exact_dedup, jaccard_join, packing, pseudonyms, queries, toxicity
from cyclewatch.llm.token_bytes import read_ranks, tokenizer_file
from cyclewatch.session import run_dir
from cyclewatch.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a model of the labelled ones finds toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels")).where(~queries.held_out("doc_id"))
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model, "toxicity_of_text")
    return scored.where(F.col("toxicity_of_text") < queries.TOXIC_FROM).select(*docs.columns)


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of each text."""
    return _without(docs, exact_dedup.exact_duplicates(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the smallest id of each group of near copies."""
    return _without(docs, jaccard_join.near_duplicates(docs).where("doc_id != component_id"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms; ``n_chars`` follows the new texts."""
    key = spark.conf.get(queries.KEY_SETTING, queries.TRIAL_KEY)
    hidden = pseudonyms.pseudonymise(docs, key, count_col="values_replaced_in_text")
    return hidden.withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where the tokens of each document go in the training sequences."""
    ranks = read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return packing.pack(packing.token_pieces(docs, ranks))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored in the shared folder."""
    docs, folder = queries.documents(spark, tables_dir), run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
