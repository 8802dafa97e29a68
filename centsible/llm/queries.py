"""Ready-made jobs over a folder of corpus tables.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding) and ``benchmark`` (item_id, text) as Parquet.  Each job covers the
whole of its table.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_scratch_folder
from . import (budgets, decontamination, encoding, extraction, hard_negatives as mining, language, lines, mixing, near_duplicates, search, toxicity,
               vector_codes as compression, vectors, warc)
from .sampling import fold


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder.  Workers are told where this package lies, for
    sessions started from another folder."""
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labels = read(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    found = language.predicted_language(F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digest of every document's token ids and of their decoding."""
    docs = read(spark, folder, "documents")
    coded = docs.select("doc_id", encoding.encode_and_decode(F.col("text"), tokenizer("word_bpe_49k.json")).alias("coded"))
    return coded.select("doc_id", encoding.token_count(F.col("coded.ids")).alias("n_tokens"), F.sha2("coded.ids", 256).alias("ids_sha256"),
                        F.sha2(F.encode("coded.decoded", "UTF-8"), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    weights = extraction.learn(pages)
    found = pages.select("page_id", "url", extraction.main_text(F.col("html"), weights).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors that score highest for every fiftieth vector."""
    vectors = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), search.quantised(F.col("embedding")).alias("vector"))
    return search.top_k(vectors, vectors.where("id % 50 = 0"), k=5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return decontamination.benchmark_overlaps(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and digest of every document after shared lines are dropped."""
    docs = lines.drop_repeated_lines(read(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as written to and read back from WARC archives."""
    target = new_scratch_folder(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), target)
    return warc.read_archives(spark, target).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    counted = budgets.prefix_token_counts(read(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    total = budgets.total_tokens(F.col("prefix_tokens"))
    return counted.select("doc_id", "n_bytes", total.alias("n_tokens"), (total > 1024).alias("over_limit"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector.  A seventh of the labels is
    moved on by one first, as stand-ins for labels that do not fit their vectors."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = vectors.whole_vectors(read(spark, folder, "embeddings"), "vec_id", "embedding", label=label)
    return mining.mine(rows, "id % 100 = 0")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as 16 codebook entries, with what the code loses."""
    rows = vectors.whole_vectors(read(spark, folder, "embeddings"), "vec_id", "embedding", label=F.col("label"))
    return compression.compress(rows).withColumnRenamed("id", "vec_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    mix, docs = mixing.mixture(read(spark, folder, "documents"))
    taken = mix.groupBy("key").agg(F.sum("words").alias("taken"))
    return docs.join(taken, "key", "left").select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                                                  F.coalesce("taken", F.lit(0)).alias("taken"))
