"""Corpus jobs over a folder of tables: each applies one operator to a whole table and reports per row.

Tokenizer files are read from `tokenizers`, a folder that defaults to the environment
variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.byte_pairs import token_digests
from martlake.llm.contamination import contamination_report
from martlake.llm.labelled import fold
from martlake.llm.languages import add_languages, learn_languages, main_language
from martlake.llm.language_model import score_texts
from martlake.llm.line_quality import score_quality
from martlake.llm.near_duplicates import near_duplicate_groups
from martlake.llm.quality_rules import judge_quality
from martlake.llm.repeated_passages import cut_repeats
from martlake.llm.token_counts import length_report
from martlake.llm.toxicity import score_toxicity
from martlake.llm.url_filter import judge_urls


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good each document is by its lines; labels of one fold in four are never learned from."""
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    documents = read(spark, folder, "documents").select("doc_id", "text")
    scored = score_quality(documents, read(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's token ids and of the text they decode to."""
    return token_digests(read(spark, folder, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    return contamination_report(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic; labels of one fold in five are never learned from."""
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    documents = read(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, read(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(read(spark, folder, "documents"), width=4)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes that stand anywhere else."""
    cut = cut_repeats(read(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document and whether the base rules and the learned rules keep it."""
    judged = judge_quality(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of each document under models learned from nine tenths of the documents."""
    learn = fold(F.col("doc_id"), 10) != 0
    return score_texts(read(spark, folder, "documents"), learn)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by rules and by the verdicts on its aliases."""
    return judge_urls(read(spark, folder, "pages"))


def document_lengths(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 1,024 tokens."""
    return length_report(read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The main language of each document and its share of the text; one fold in three is never learned from."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold(F.col("doc_id"), 3) == 1, F.lit(False))
    found = add_languages(documents.drop("lang"), learn_languages(documents.where(~held_out)))
    name, share = main_language()
    return found.select("doc_id", held_out.alias("held_out"), name.alias("lang_pred"), share.alias("score"))
