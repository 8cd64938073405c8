"""Operators on single texts against the tokenizer libraries and plain Python; all texts are made up."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
import tokenizers

from martlake.llm import contamination
from martlake.llm.byte_pairs import decode, encode, token_digests
from martlake.llm.contamination import find_contamination
from martlake.llm.pretokens import PATTERN
from martlake.llm.quality_rules import judge_quality, learn_rules, text_statistics
from martlake.llm.suffix_arrays import common_prefixes, suffix_array
from martlake.llm.token_counts import count_tokens

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " ", "a" * 3000, "ab" * 500, " " * 300, "x  y \n z\n\n  q \t", "it's <|endoftext|> they'll<|endoftext|>", "\x1c\x1d a\x85b　c", "日本語テキスト" * 40, "½ ²³ ٣٤ é 👩‍👧"]


def mixed_texts(count: int) -> list[str]:
    draw = random.Random(7)
    return ["".join(draw.choice(" \n\tab'se1.é\x1c\xa0") for _ in range(60)) for _ in range(count)]


@pytest.fixture(scope="module")
def texts(spark):
    rows = list(enumerate(ODD + mixed_texts(400)))
    return spark.createDataFrame(rows + rows[:3], "doc_id long, text string")


def test_token_ids_match_the_library_and_decode_to_the_text(texts):
    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = decode(encode(texts, RANKS), RANKS).collect()
    assert len(rows) == texts.count()
    for row in rows:
        assert row["token_ids"] == library.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
    for row in token_digests(texts, RANKS).collect():
        ids = library.encode_ordinary(dict(enumerate(ODD + mixed_texts(400)))[row["doc_id"]] or "")
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_token_counts_match_the_library(texts):
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    for row in count_tokens(texts.withColumn("n_tokens", texts.doc_id), TOKENIZER).collect():
        assert row["n_tokens"] == len(library.encode(row["text"] or "", add_special_tokens=False).ids)


def test_text_statistics_match_plain_counts(spark):
    texts = [*ODD, "a b c d e a b c d e f\n\nx\nx\n x", "a " * 50, "one two three four five six"]
    for row in text_statistics(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert row["n_words"] == len(words)
        assert row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == sum(text.count(c) for c in "#*$%&|<>")
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == len(inside)


def test_rules_are_learned_only_where_they_separate(spark):
    good = "these are plain words of a made up text without any marks number"
    bad = "these$$ are## plain** words%% of&& a|| made<< up>> text## without$$ any marks"
    rows = [(i, f"{bad if i % 2 else good} {i}") for i in range(200)]
    documents = spark.createDataFrame([*rows, (None, None), (900, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(120)] + [(3, None)], "doc_id long, quality int")
    kept = {row["doc_id"]: row["kept"] for row in judge_quality(documents, labels).collect()}
    assert all(kept[i] == (i % 2 == 0) for i, _ in rows)
    assert not kept[None] and not kept[900]
    assert judge_quality(documents, labels.limit(0)).where("kept").count() == 200
    assert learn_rules([], []) == []


def test_contamination_marks_every_word_of_a_window(spark):
    item = "Alpha beta, gamma délta epsilon zeta eta theta iota kappa lambda"
    documents = [
        (1, "before ALPHA beta gamma DÉLTA".replace("É", "é") + " epsilon; zeta eta theta iota kappa after"),
        (2, "alpha beta gamma"),
        (3, None),
        (4, "short item stands here: Two  words!"),
    ]
    benchmark = [(10, item), (9, item), (11, "two words"), (12, None), (13, "")]
    found = find_contamination(
        spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(benchmark, "item_id long, text string")
    )
    rows = {row["doc_id"]: row for row in found.collect()}
    assert (rows[1]["found"]["n_words"], rows[1]["found"]["n_hit"], rows[1]["found"]["item_ids"]) == (12, 10, ["10", "9"])
    [span] = rows[1]["found"]["spans"]
    assert rows[1]["text"][span["start"] : span["end"]].startswith("ALPHA") and rows[1]["text"][: span["end"]].endswith("kappa")
    assert rows[2]["found"]["n_hit"] == 0 and rows[3]["found"]["n_words"] == 0
    assert (rows[4]["found"]["n_hit"], rows[4]["found"]["item_ids"]) == (2, ["11"])


@pytest.mark.parametrize(("size", "letters"), [(1, 1), (9, 1), (300, 1), (2000, 2), (3000, 4)])
def test_suffix_arrays_and_common_prefixes(size, letters):
    data = np.random.default_rng(size).integers(97, 97 + letters, size).astype(np.uint8)
    data = np.concatenate([data, data[: size // 2], data])
    raw = data.tobytes()
    order = suffix_array(data)
    assert [raw[i:] for i in order] == sorted(raw[i:] for i in range(len(raw)))
    shared = [0] + [min(200, len(os.path.commonprefix([raw[a:], raw[b:]]))) for a, b in zip(order, order[1:])]
    assert common_prefixes(data, order, 200, stretches=7).tolist() == shared


def test_contamination_equals_a_search_for_every_window(spark, monkeypatch):
    monkeypatch.setattr(contamination, "AUTOMATON_BYTES", 300)  # several automatons
    draw = random.Random(5)
    sentence = lambda n: "".join(draw.choice(["a", "B", "é", "7", "ab"]) + draw.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(f"q{i}", sentence(draw.choice([0, 1, 2, 5, 9]))) for i in range(60)] + [("q3", "a b"), (None, "7 7 7 7"), ("none", None)]
    texts = [*(sentence(draw.choice([0, 3, 30, 90])) for _ in range(80)), None, "", sentence(40_000)]
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows: dict[tuple, set] = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(len(w) - 3, min(len(w), 1))):
            windows.setdefault(tuple(w[i : i + 4]), set()).add(item_id)
    expected = []
    for text in texts:
        w, hit, ids = words(text), set(), set()
        for size in range(1, 5):
            for i in range(len(w) - size + 1):
                if (found := windows.get(tuple(w[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    ids |= found
        expected.append((len(w), len(hit), sorted(ids - {None})))
    documents = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    found = find_contamination(documents, spark.createDataFrame(items, "item_id string, text string"), width=4).collect()
    assert {r["doc_id"]: tuple(r["found"])[:3] for r in found} == dict(enumerate(expected)) and found[0]["n_words"] == "kept"
    assert find_contamination(documents.limit(0), documents.select(documents.doc_id.alias("item_id"), "text")).count() == 0


def test_a_large_benchmark_builds_each_automaton_once_for_a_batch():
    groups = [((f"q{group}", f"w{group} x y"),) for group in range(5)]
    contamination._automaton.cache_clear()
    found = contamination.scan_texts([f"a w{i % 7} x y b" for i in range(200)], groups, 3)
    assert contamination._automaton.cache_info().misses == 5
    assert [one[2] for one in found] == [[f"q{i % 7}"] if i % 7 < 5 else [] for i in range(200)]
