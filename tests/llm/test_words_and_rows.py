"""Spelling variants, language mixtures and the Merkle manifest against plain Python; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martlake.llm.languages import add_languages, learn_languages, main_language
from martlake.llm.merkle import audit_rows
from martlake.llm.queries import document_languages
from martlake.llm.spelling import spelling_variants


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1 :] == b[same + 1 :] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1 :])


def test_spelling_variants_match_all_pairs(spark):
    draw = random.Random(5)
    base = ["".join(draw.choices("abcdéè", k=draw.randint(4, 9))) for _ in range(60)]
    words = []
    for word in base:
        words += [word] * draw.randint(3, 40)
        for _ in range(6):  # misspellings made up for the test
            at = draw.randrange(len(word))
            words += [draw.choice([word[:at] + word[at + 1 :], word[:at] + "b" + word[at:], word[:at] + "c" + word[at + 1 :]])] * draw.randint(1, 9)
    long = "a" * 3000
    words += [long] * 3 + [long + "b"] * 7 + [long + "bb"] * 15 + ["ÀBCDE", "ÀBCDE", "Àbcde"]
    draw.shuffle(words)
    texts = [" ".join(words[i::50]) for i in range(50)] + [None, "", "12 34"]
    n = {w: c for w, c in Counter(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(words)))).items() if c >= 3 and len(w) >= 5}
    near = {w: [x for x in n if abs(len(x) - len(w)) < 2 and one_edit_apart(w, x)] for w in n}
    forms = {w: min(xs, key=lambda x: (-n[x], x)) for w, xs in near.items() if xs}
    forms = {w: x for w, x in forms.items() if n[x] >= 2 * n[w]}
    roots = {}
    for word in n:
        roots[word] = word
        while roots[word] in forms:
            roots[word] = forms[roots[word]]
    documents = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    rows = spelling_variants(documents).collect()
    assert {r["word"]: tuple(r)[1:] for r in rows} == {
        w: (forms.get(w), roots[w], n[w], len(near[w]), n[forms[w]] if w in forms else None) for w in n
    }
    assert len(rows) == len(n) and long in n and any(roots[forms[w]] != forms[w] for w in forms)
    assert spelling_variants(documents.where("text is null")).count() == 0


@pytest.fixture(scope="module")
def speech():
    draw = random.Random(8)
    sounds = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["strp", "enz", "gru", "ix"], "cc": ["éou", "vre", "aiz", "qua"]}
    return lambda lang, size: " ".join("".join(draw.choices(sounds[lang], k=draw.randint(1, 4))) for _ in range(size))


def test_languages_of_mixed_texts(spark, speech):
    known = [(i, speech(lang, 40), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 20)]
    learned = learn_languages(spark.createDataFrame([*known, (90, None, "aa"), (91, "x", None)], "doc_id long, text string, lang string"))
    assert learned.names == ("aa", "bb", "cc")
    asked = [
        (1, speech("aa", 60), {"aa": 1}), (2, f"{speech('bb', 90)} {speech('cc', 30)}", {"bb": 0.75, "cc": 0.25}), (3, speech("cc", 1), {"cc": 1}),
        (4, "", {}), (5, None, {}), (6, " 12 ## ", {}), (7, speech("bb", 60_000), {"bb": 1}), (7, speech("aa", 60), {"aa": 1}),
    ]
    documents = spark.createDataFrame([(i, t, 5, 6) for i, t, _ in asked], "doc_id long, text string, languages int, n int")
    name, share = main_language()
    rows = add_languages(documents, learned).withColumns({"name": name, "share": share}).collect()
    assert len(rows) == len(asked) and {r["n"] for r in rows} == {6}
    for row, (_, _, expected) in zip(rows, asked, strict=True):
        assert row["languages"] == pytest.approx(expected, abs=0.05)
        assert row["name"] == max(expected, key=expected.get, default="und")
        assert row["share"] == pytest.approx(max(expected.values(), default=0), abs=0.05)
    nothing = learn_languages(documents.limit(0).withColumn("lang", F.lit("aa")))
    assert [r["languages"] for r in add_languages(documents, nothing).collect()] == [{}] * len(asked)


def test_held_out_languages_of_the_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    found = document_languages(spark, folder)
    right = found.where("held_out").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id").where("lang is not null")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(hashes: list[str], at: int) -> tuple[str, list[str]]:
    """The root of a tree and the siblings on the way there."""
    siblings = []
    while len(hashes) > 1:
        first = at // 8 * 8
        siblings += [x for i, x in enumerate(hashes[first : first + 8], first) if i != at]
        hashes, at = [digest(*hashes[i : i + 8]) for i in range(0, len(hashes), 8)], at // 8
    return hashes[0], siblings


@pytest.mark.parametrize("sizes", [[1], [1, 8, 9, 600], [3] * 11])
def test_manifest_proves_every_row(spark, sizes):
    rows = [(None if i == 0 else f"p{i:02}", k if k else None, f"Text é {k}") for i, size in enumerate(sizes) for k in range(size)]
    rows += [rows[-1]] * (len(sizes) > 1)  # a repeated row
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for part, key, text in sorted(rows, key=lambda r: (r[0] or "", r[1] or 0)):
        trees.setdefault(part, []).append((key, digest(field(key), field(text)), text))
    tops = [climb([leaf for _, leaf, _ in tree], 0)[0] for tree in trees.values()]
    expected = Counter()
    for number, tree in enumerate(trees.values()):
        root, upper = climb(tops, number)
        for at, (key, leaf, text) in enumerate(tree):
            siblings = climb([leaf for _, leaf, _ in tree], at)[1]
            expected[key, leaf, tops[number], root, digest(*siblings, *upper), "7" not in text] += 1
    copy = F.replace("text", F.lit("7"), F.lit("x"))
    table = spark.createDataFrame(rows, "part string, key long, text string").withColumns({"copy": copy, "place": F.lit(1), "hash": F.lit("x")})
    found = audit_rows(table, "part", "key", ["key", "text"], {"text": "copy"}).collect()
    assert Counter((r["key"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in found) == expected
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)


def test_manifest_of_nothing(spark):
    assert audit_rows(spark.createDataFrame([], "part string, key long"), "part", "key", ["key"]).count() == 0
