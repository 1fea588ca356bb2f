"""The corpus operators with production parameters, each over the whole of its
table in ``sf_dir``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm import bpe, embeddings, importance, infill, jaccard, langid, leaks, packing, sharding, suffixes, urls, warc

URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]
SHARDS = 8
SEQUENCE_TOKENS, END_ID = 2048, 1
REPEATED_BYTES = 400
#: The pages table doesn't say when its pages were captured.
ARCHIVE_DATE = "2026-01-01T00:00:00Z"


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def packing_tokenizer() -> tuple[str, str]:
    """The vocabulary's rank file and its tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), tokenizer_file()


def tokenizer_file() -> str:
    """The tokenizer's vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, "url", URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's shard and place in it, and its shard once one is added."""
    documents = _table(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"))
    return (sharding.shard_rows(documents, "doc_id", ["doc_id", "size", "text_crc32"], SHARDS)
            .select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that share 85 % of their four-word shingles, by component."""
    return jaccard.ngram_components(_table(spark, sf_dir, "documents"), "doc_id", "text", n=4, percent=85)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences."""
    return (packing.pack_documents(_table(spark, sf_dir, "documents"), "doc_id", "text", packing_tokenizer(), END_ID, SEQUENCE_TOKENS)
            .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every page, then report each record as read back."""
    root = warc.write_archive(_table(spark, sf_dir, "pages"), "page_id", "url", "html", ARCHIVE_DATE)
    return (warc.read_headers(spark, root)
            .join(warc.read_payloads(spark, root).select("digest", "payload_bytes"), "digest")
            .select(F.col("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
                    "record_type", F.col("refers_to").cast("long").alias("refers_to")))


def long_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses when byte strings that occur twice are removed."""
    documents = _table(spark, sf_dir, "documents")
    changed = (suffixes.trimmed_texts(documents, "text", REPEATED_BYTES)
               .select("text_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))
    whole = documents.select("doc_id", *suffixes.text_key("text"), F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256).alias("sha256"))
    return (whole.join(changed, ["text_id", "n_bytes"], "left")
            .select("doc_id", F.coalesce("n_bytes", F.lit(0)).alias("n_bytes"), F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
                    F.coalesce("n_spans", F.lit(0)).alias("n_spans"), F.coalesce("kept_sha256", "sha256").alias("kept_sha256")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    documents = _table(spark, sf_dir, "documents")
    held_out = F.coalesce(F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1, F.lit(False))
    net = langid.train(documents.filter(~held_out & F.col("doc_id").isNotNull()), "text", "lang")
    return (documents.select("doc_id", held_out.alias("held_out"), langid.predict(documents, "text", net).alias("found"))
            .select("doc_id", "held_out", F.col("found.label").alias("lang_pred"), "found.score"))


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings of equal labels with a cosine of 0.93 or more, by component."""
    found = embeddings.near_duplicates(_table(spark, sf_dir, "embeddings"), "vec_id", "embedding", "label", 0.93)
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the bytes that hold it."""
    documents = _table(spark, sf_dir, "documents")
    hits = leaks.leaks_in(documents, "text", _table(spark, sf_dir, "benchmark"), "item_id", "text")
    return (documents.select("doc_id", F.explode(hits).alias("hit"))
            .select("doc_id", F.col("hit.item").alias("item_id"), "hit.edits", F.col("hit.first").alias("first_byte"),
                    F.col("hit.last").alias("end_byte")))


def infilling_samples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle, and the text as restored."""
    samples = infill.rearrange(_table(spark, sf_dir, "documents"), "doc_id", "text")
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return samples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest("output").alias("output_sha256"),
                          digest(infill.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A draw of a quarter of the documents, likelier the more they resemble the benchmark."""
    return importance.resample(_table(spark, sf_dir, "documents"), "doc_id", "text", _table(spark, sf_dir, "benchmark"), "text")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's token ids, and the text that they decode to."""
    codec = bpe.Codec(spark, tokenizer_file())
    found = _table(spark, sf_dir, "documents").select("doc_id", codec.round_trip("text").alias("found"))
    return found.select("doc_id", bpe.token_count("found.ids").alias("n_tokens"), F.sha2("found.ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("found.text", "UTF-8"), 256).alias("decoded_sha256"))
