"""Clean a table of documents for language-model training, stage by stage.

Each stage reads what the one before it kept. `run` writes every stage's result as
Parquet under the session's checkpoint folder, so that a lost executor costs at most
the running stage, and returns the last one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.llm.byte_pairs import encode
from martlake.llm.contamination import find_contamination
from martlake.llm.key_filter import split_by_keys
from martlake.llm.near_duplicates import near_duplicate_groups
from martlake.llm.quality_rules import judge_quality, where_computed
from martlake.llm.queries import read, tokenizer_file
from martlake.llm.repeated_passages import cut_repeats
from martlake.session import run_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base rules and the learned quality rules."""
    judged = judge_quality(docs, read(spark, sf_dir, "labels"))
    return where_computed(judged, F.col("kept")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of rows that repeat an id and text."""
    groups = near_duplicate_groups(docs)
    copies = groups.where("not kept").select("doc_id").distinct().checkpoint()
    near, alone = split_by_keys(docs, copies, "doc_id")
    kept = alone.unionByName(near.join(copies, "doc_id", "left_anti"))
    repeated = docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    if not repeated.isEmpty():
        once = kept.join(repeated, "doc_id", "left_anti")
        kept = once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand elsewhere too; documents with nothing else go.

    Where a cut splits a character, its remaining bytes go as well.
    """
    others = [c for c in docs.columns if c != "text"]  # apart, since the cut adds columns of its own
    size = F.coalesce(F.length("text"), F.lit(-1)).alias("size")
    found = cut_repeats(docs.select(F.struct(*others).alias("doc"), "doc_id", size, "text"), as_text=True)
    text = F.when(F.col("size") >= 0, F.col("kept"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    left = found.where("size <= 0 or kept <> ''")
    return left.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without passages of benchmark items."""
    found = find_contamination(docs, read(spark, sf_dir, "benchmark"))
    return found.where("found.n_hit = 0").select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids, their number, and whether they decode to its text."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = encode(docs, ranks, decoded="decoded")
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.withColumns({"n_tokens": F.size("token_ids").cast("long"), "round_trip": same}).drop("decoded")


STAGES = [
    ("quality rules", filter_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in `sf_dir`."""
    folder = run_folder(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
