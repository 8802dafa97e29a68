"""Prepare a document collection for training a language model.

Each stage reads the documents that the one before it kept and returns those
that it keeps, with all columns of ``documents``; the last adds token ids.
``run`` writes every stage's result as Parquet before the next one reads it, so
a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centsible.llm import decontamination, encoding, language, lines, near_duplicates
from centsible.llm.queries import read, tokenizer
from centsible.session import new_scratch_folder

#: Below this probability of the best language a text counts as in none of them.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; ``lang`` labels train the model."""
    model = language.train(docs)
    found = language.predicted_language(F.col("text"), model)
    return docs.where((found["lang_pred"] != language.UNKNOWN) & (found["score"] >= LEAST_LANGUAGE_SCORE))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that many of them share."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id.  Of
    equal texts without words, such as those that lost all their lines, one
    stays as well; a missing text counts as an empty one."""
    groups = near_duplicates.near_duplicate_groups(docs)
    wordless = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(~F.col("text").rlike(r"[\p{L}\p{N}]"))
    first = wordless.groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    repeated = wordless.select("doc_id").join(first.select("doc_id"), "doc_id", "left_anti")
    kept = groups.where("group_id = doc_id").select("doc_id").join(repeated, "doc_id", "left_anti")
    return docs.join(kept, "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.without_benchmark(docs, read(spark, sf_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with ``n_tokens``, packed token ``ids``, and those ids ``decoded``."""
    coded = encoding.encode_and_decode(F.col("text"), tokenizer("word_bpe_49k.json"))
    return (docs.select("*", coded.alias("coded"))
            .select(*docs.columns, encoding.token_count(F.col("coded.ids")).alias("n_tokens"), "coded.*"))


STAGES = [
    ("language", keep_known_languages),
    ("shared lines", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    target = new_scratch_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
