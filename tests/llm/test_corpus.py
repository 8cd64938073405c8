"""Operators over a whole corpus against brute force; all texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlake.llm import near_duplicates
from martlake.llm.components import connected_components
from martlake.llm.language_model import score_texts
from martlake.llm.line_quality import score_quality
from martlake.llm.near_duplicates import near_duplicate_groups
from martlake.llm.repeated_passages import cut_repeats
from martlake.llm.toxicity import score_toxicity
from martlake.llm.url_filter import judge_urls


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Random words with exact and near copies, shared passages and odd rows."""
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 7))) for _ in range(400)]
    made = [" ".join(draw.choices(words, k=draw.randint(1, 250))) for _ in range(120)]
    passage = " ".join(draw.choices(words, k=70))
    for _ in range(60):
        copy = draw.choice(made[:20]).split(" ")
        for _ in range(draw.randint(0, 8)):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        made.append(" ".join(copy))
    made += [f"{draw.choice(words)} {passage} {draw.choice(words)}" for _ in range(15)] + ["x y " * 300, "", " \n", "one"]
    return [*((i + 1, text) for i, text in enumerate(made)), (5000, None), (5001, made[3])]


def lower_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())


def test_near_duplicate_groups_match_all_pairs(spark, texts):
    sets = {}
    for i, text in texts:
        words = lower_words(text)
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    lowest = {i: i for i in sets}
    changed = True
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in linked:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != low or lowest[b] != low
            lowest[a] = lowest[b] = low
    documents = spark.createDataFrame([*texts, (None, texts[0][1])], "doc_id long, text string")
    rows = near_duplicate_groups(documents, width=4).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        if row["doc_id"] is not None:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), lowest[row["doc_id"]])
        assert row["kept"] == (row["doc_id"] == row["component_id"])


def test_repeated_bytes_match_a_count_of_all_strings(spark, texts):
    raw = {i: (text or "").encode() for i, text in texts}
    counts = Counter(b[k : k + 200] for b in raw.values() for k in range(len(b) - 199))
    rows = cut_repeats(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        content = raw[row["doc_id"]]
        gone = {k + j for k in range(len(content) - 199) if counts[content[k : k + 200]] > 1 for j in range(200)}
        assert bytes(row["kept"]) == bytes(b for k, b in enumerate(content) if k not in gone)
        assert row["n_spans"] == sum(k - 1 not in gone for k in gone)


def test_word_scores_match_counts_and_pairs_help(spark, texts):
    documents = spark.createDataFrame(texts, "doc_id long, text string")
    rows = {row["doc_id"]: row for row in score_texts(documents, F.col("doc_id") % 5 != 0).collect()}
    tokens = {i: [*lower_words(text), None] for i, text in texts}
    seen = Counter(token for i, own in tokens.items() if i % 5 for token in own)
    total = sum(seen.values())
    for i, own in tokens.items():
        expected = sum(math.log10((seen[t] + 0.1) / (total + 0.1 * (len(seen) + 1))) for t in own)
        assert rows[i]["base_score"] == pytest.approx(expected)
        assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(own), sum(seen[t] > 0 for t in own), total)
    assert sum(row["score"] for row in rows.values()) > sum(row["base_score"] for row in rows.values())


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 200), (None, 3), (7, 3), (7, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_blocks_reach_aliases_but_not_allowed_groups(spark):
    page = '<html><head><link rel="canonical" href="{}"></head></html>'.format
    refresh = '<meta http-equiv="refresh" content="0; url=/other">'
    pages = [
        (1, "http://a.org/x", page("https://b.net/es/1")),
        (2, "https://c.org/y#top", page("http://a.org/x")),
        (3, "http://d.org/z", page("http://e.com/fine")),
        (4, "http://e.com/fine", page("https://b.net/fr/2")),
        (5, "http://WWW.Example.com/en/1?q", None),
        (6, "http://sub.example.com/en/1", ""),
        (7, None, page("https://b.net/es/1")),
        (8, "no scheme", refresh),
        (9, "http://f.org/a", refresh),
    ]
    rows = {r["page_id"]: r for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    verdicts = {i: row["verdict"] for i, row in rows.items()}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block", 7: "allow", 8: "allow", 9: "allow"}
    assert (rows[5]["host"], rows[5]["path"], rows[5]["rule"]) == ("www.example.com", "/en/1", "www.example.com/en/")


@pytest.mark.parametrize(("score", "label", "threshold", "least"), [(score_toxicity, "toxic", 0.5, 0.7), (score_quality, "quality", 0.7, 0.9)])
def test_classifiers_on_held_out_documents(spark, data_root, score, label, threshold, least):
    folder = f"{data_root}/sf0.1"
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = score(documents, labels.where("doc_id % 4 <> 0")).join(labels.where("doc_id % 4 = 0"), "doc_id")
    right = scored.groupBy(label).agg(F.avg(((F.col("score") >= threshold) == (F.col(label) == 1)).cast("int")).alias("right"))
    assert all(row["right"] >= least for row in right.collect())


def test_classifiers_without_labels_or_rows(spark):
    documents = spark.createDataFrame([(1, "a"), (2, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    for score in (score_toxicity, score_quality):
        assert score(documents, labels).where("score between 0 and 1").count() == 3
        assert score(documents.limit(0), labels).count() == 0


def test_many_copies_just_too_far_apart(spark, monkeypatch):
    """Copies of one text that differ in so many words that few are linked, compared in parts of a few texts."""
    monkeypatch.setattr("martlake.llm.near_duplicates.TILE_SETS", 8)
    draw = random.Random(11)
    base = [f"w{i}" for i in range(200)]
    made = []
    for _ in range(80):
        copy = list(base)
        for at in draw.sample(range(0, 200, 8), draw.choice([3, 5, 6, 7])):
            copy[at] = f"x{draw.random()}"
        made.append(copy)
    sets = [{tuple(words[k : k + 4]) for k in range(197)} for words in made]
    lowest = list(range(80))
    for _ in range(80):
        for a in range(80):
            for b in range(80):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    lowest[a] = lowest[b] = min(lowest[a], lowest[b])
        if all(lowest[x] == lowest[lowest[x]] for x in range(80)):
            break
    documents = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(made)], "doc_id long, text string")
    found = {row["doc_id"]: row["component_id"] for row in near_duplicate_groups(documents, width=4).collect()}
    assert [found[i] for i in range(80)] == lowest and 1 < len(set(lowest)) < 80


def test_near_sketches_are_joined_by_few_edges(spark):
    """A list of 50 nodes with equal sketches has 1,225 pairs, of which 49 connect them all."""
    nodes = spark.range(50).select(F.col("id").alias("set_id"), *(F.lit(0).cast("long").alias(name) for name in near_duplicates._BITS))
    lists = nodes.select("set_id", F.col("set_id").alias("component"), F.lit(7).cast("long").alias("token"))
    edges = near_duplicates._maybe_linked(lists, nodes, 0.8)
    assert edges.count() == 49
    assert connected_components(edges).select("component").distinct().count() == 1
