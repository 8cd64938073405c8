"""Stages of the corpus pipeline on made-up documents with odd columns."""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from martlake.llm import byte_pairs
from martlake.llm.queries import tokenizer_file
from martlake.llm.textarrays import text_slices


def test_cut_stage_keeps_characters_and_columns(spark):
    passage = "".join(f"é{i} " for i in range(80))
    texts = [f"ab\ufffd {passage}!", f"cd {passage}?", passage, "kept \ufffd", "", None]
    documents = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    clashing = {name: F.lit(name) for name in ("spans", "kept", "row", "open", "size", "_block", "n_bytes")}
    documents = documents.withColumns(clashing | {"tags": F.array(F.lit("a"))})
    found = corpus_pipeline.cut_repeated_passages(spark, documents, "")
    assert found.columns == documents.columns
    rows = {r["doc_id"]: r for r in found.collect()}
    assert {i: r["text"] for i, r in rows.items()} == {0: "ab\ufffd!", 1: "cd?", 3: "kept \ufffd", 4: "", 5: None}
    assert all(r[name] == name for r in rows.values() for name in clashing) and rows[0]["n_chars"] == 4


def test_token_stage_round_trips(spark):
    documents = spark.createDataFrame([(1, "Héllo  wörld\n"), (2, None), (3, "a" * 3000)], "doc_id long, text string")
    rows = corpus_pipeline.tokenize(spark, documents, "").collect()
    assert all(r["round_trip"] for r in rows) and [r["text"] for r in rows] == ["Héllo  wörld\n", None, "a" * 3000]


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    text = " ".join(f"w{i}" for i in range(60))
    documents = spark.createDataFrame([(4, text), (2, text + " end"), (3, "something else"), (3, "something else"), (5, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "").collect()
    assert sorted(r["doc_id"] for r in kept) == [2, 3, 5]


def test_remembered_tokens_take_little_memory():
    coder = byte_pairs.BytePairCoder(byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    pieces = [" word", "Hello", "12345"]
    found = coder.encode_pieces(pieces)
    assert all(sys.getsizeof(ids) < 80 for ids in found)
    assert [len(ids) // 4 for ids in found] == coder.encode(next(text_slices(pa.array(pieces)))).value_lengths().to_pylist()


def test_common_pieces_need_no_database():
    coder = byte_pairs.BytePairCoder(byte_pairs.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken")))
    texts = pa.array(["banana bandana", None, "aaaaaaa", " unbelievable\n\n", "日本語"])
    coder.db.close()
    ids = coder.encode(next(text_slices(texts)))
    assert coder.decode(ids).to_pylist() == [(text or "").encode() for text in texts.to_pylist()]
    assert coder.decode(pa.array([[-1, 1 << 30], None], pa.list_(pa.int32()))).to_pylist() == [b"", b""]
