"""Cleans a documents table and packs it for training.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before kept, and the folder of the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm import jaccard, langid, leaks, packing, queries, suffixes
from tessera.llm.common import settle

#: Least probability of a document's language: more than all others together.
LEAST_SCORE = 0.5
#: Words of the shortest passage that may not repeat.
PASSAGE_WORDS = 51


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language the network tells with ``LEAST_SCORE``.  Where
    no labelled text can teach it, keep all that have letters."""
    net = langid.train(docs, "text", "lang")
    if net is None:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(langid.predict(docs, "text", net)["score"] >= LEAST_SCORE)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest id (null
    comes last), and repeated rows once.  Rows are told apart by id and text."""
    own = F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", own.alias("row_key"))
    groups = settle(jaccard.ngram_components(rows, "row_key", "text", n=5, percent=80).select("row_key", "component_id").distinct(), "near-copies")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    kept = (rows.select("row_key", "doc_id").distinct().join(groups, "row_key")
            .groupBy("component_id").agg(F.min_by("row_key", order).alias("row_key")).select("row_key"))
    return rows.join(settle(kept, "kept-rows"), "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def without_long_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of ``PASSAGE_WORDS`` words that occur twice out of the texts.  Shorter
    ones stay, also where several stand side by side.  Null texts stay null."""
    text_id, n_bytes = suffixes.text_key("text")
    changed = suffixes.trimmed_texts(docs, "text", PASSAGE_WORDS, suffixes.Words).select("text_id", "n_bytes", "kept")
    rows = docs.select(F.struct(*docs.columns).alias("row"), text_id, n_bytes).join(changed, ["text_id", "n_bytes"], "left")
    text = F.coalesce(F.col("kept").cast("string"), F.col("row.text"))
    fresh = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[fresh.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return docs.filter(F.size(leaks.leaks_in(docs, "text", benchmark, "item_id", "text")) == 0)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Say where each piece of each document's tokens goes among the sequences."""
    return packing.pack_documents(docs, "doc_id", "text", queries.packing_tokenizer(), queries.END_ID, queries.SEQUENCE_TOKENS)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("long repeats", without_long_repeats),
    ("benchmark leaks", without_benchmark_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table in ``sf_dir``, each written before the
    next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
