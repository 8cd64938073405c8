"""Quality rules learned as a decision list over text statistics.

The statistics are plain Spark SQL expressions over a whole text. Sequential covering
learns from labelled ones: it grows a conjunction of thresholds that picks out bad
texts, prunes it on rows set aside, keeps it if it is precise, removes what it covers
and starts again. The result is an ordered list of rules that anyone can read, applied
as one conditional expression.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\f\r"

#: Ratios that rules may test, from the columns of `text_statistics`.
FEATURES = {
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "marks_per_word": "n_marks / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
    "words_per_line": "n_words / n_lines",
}


def text_statistics(documents: DataFrame, window: int = 5) -> DataFrame:
    """Add counts of each text: words and their characters, symbols, lines that repeat, words in repeated windows.

    Words are parted by white space; NULL and empty texts have none and get zeros.
    A window of `window` words counts when the text has it more than once, and
    every word in such a window counts once. Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, r"[ \t-\r]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACES)) != "")
    counted = documents.withColumns(
        {
            "_special": F.regexp_replace(text, f"[^{SYMBOLS}!?]+", ""),
            "_lines": lines,
            "_words": words,
        }
    )
    at = lambda array, i: F.get(F.col(array), i)
    counted = counted.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.char_length(F.translate("_special", "!?", "")).cast("long"),
            "n_marks": F.char_length(F.translate("_special", SYMBOLS, "")).cast("long"),
            "_hashes": F.transform("_words", lambda w: F.xxhash64(w)),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        }
    )
    # shifts keep the order of the words in a window's value
    mixed = lambda i: reduce(
        Column.bitwiseXOR, [F.shiftleft(at("_hashes", i + k), k) for k in range(1, window)], at("_hashes", i)
    )
    counted = counted.withColumn(
        "_windows",
        F.when(
            F.size("_hashes") >= window, F.transform(F.sequence(F.lit(0), F.size("_hashes") - window), mixed)
        ).otherwise(F.array().cast("array<bigint>")),
    )
    # equal windows stand next to each other once sorted; texts without any are not sorted
    numbered = F.transform(F.col("_windows"), lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    counted = counted.withColumn(
        "_sorted", F.when(repeats, F.sort_array(numbered)).otherwise(F.array().cast("array<struct<hash:bigint,at:int>>"))
    )
    twice = F.filter(
        F.col("_sorted"),
        lambda x, i: F.coalesce(x["hash"] == at("_sorted", i + 1)["hash"], F.lit(False))
        | F.coalesce(x["hash"] == at("_sorted", i - 1)["hash"], F.lit(False)),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda x: x["at"])),
        F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
        lambda seen, i: F.struct((seen["n"] + F.least(F.lit(window), i - seen["last"])).alias("n"), i.alias("last")),
        lambda seen: seen["n"],
    )
    return counted.withColumn("n_repeat_words", covered.cast("long")).drop(
        "_special", "_lines", "_words", "_hashes", "_windows", "_sorted"
    )


def fails_base_rules() -> Column:
    """Fewer than 10 words, or more than a fifth of the words in repeated windows."""
    return F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Filter on costly computed columns.

    Spark would copy their expressions into the filter and compute them many times;
    it does not move a filter below a row number.
    """
    return df.withColumn("_row", F.monotonically_increasing_id()).where(condition & (F.col("_row") >= 0)).drop("_row")


@dataclass(frozen=True)
class Condition:
    """A threshold on one feature: at most, or above."""

    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict[str, float]) -> bool:
        return (row[self.feature] > self.threshold) == self.above

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, row: dict[str, float]) -> bool:
    return all(condition.holds(row) for condition in rule)


def _precision(rule: Rule, bad: list[dict], good: list[dict]) -> tuple[float, int]:
    hit = sum(_covers(rule, row) for row in bad)
    wrong = sum(_covers(rule, row) for row in good)
    return (hit + 1) / (hit + wrong + 2), hit


def _best_condition(bad: list[dict], good: list[dict], cuts: dict[str, list[float]]) -> Condition | None:
    """The condition with the largest information gain over the rows that a rule still covers."""
    now = log2(len(bad) / (len(bad) + len(good)))
    best, found = 1e-9, None
    for feature, thresholds in cuts.items():
        below = []
        for rows in (bad, good):
            counts = [0] * (len(thresholds) + 1)
            for row in rows:
                counts[bisect_left(thresholds, row[feature])] += 1
            below.append(counts)
        p = n = 0
        for i, threshold in enumerate(thresholds):
            p, n = p + below[0][i], n + below[1][i]
            for above, hit, wrong in ((False, p, n), (True, len(bad) - p, len(good) - n)):
                if hit and (gain := hit * (log2(hit / (hit + wrong)) - now)) > best:
                    best, found = gain, Condition(feature, above, threshold)
    return found


def learn_rules(
    bad: list[dict[str, float]],
    good: list[dict[str, float]],
    precision: float = 0.95,
    max_rules: int = 12,
    max_conditions: int = 4,
    thresholds: int = 64,
) -> list[Rule]:
    """Rules, in order, that pick out the bad rows; none if nothing separates them precisely enough.

    Every third row is set aside for pruning. A rule must reach `precision` there.
    """
    cuts = {}
    for feature in FEATURES:
        values = sorted({row[feature] for row in bad + good})
        cuts[feature] = sorted({values[i * len(values) // thresholds] for i in range(thresholds)}) if values else []
    aside = [[row for i, row in enumerate(rows) if i % 3 == 2] for rows in (bad, good)]
    grow = [[row for i, row in enumerate(rows) if i % 3 != 2] for rows in (bad, good)]
    rules: list[Rule] = []
    while grow[0] and aside[0] and len(rules) < max_rules:
        rule, covered = (), grow
        while covered[1] and len(rule) < max_conditions and (condition := _best_condition(*covered, cuts)):
            rule += (condition,)
            covered = [[row for row in rows if condition.holds(row)] for rows in covered]
        shorter = [rule[:k] for k in range(1, len(rule) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: _precision(r, *aside)[0])
        reached, hits = _precision(rule, *aside)
        if reached < precision or not hits:
            break
        rules.append(rule)
        grow, aside = ([[row for row in rows if not _covers(rule, row)] for rows in half] for half in (grow, aside))
    return rules


def labelled_statistics(documents: DataFrame, labels: DataFrame, sample_rows: int) -> tuple[list[dict], list[dict]]:
    """Features of bad and of good labelled texts that pass the base rules, `sample_rows` at most.

    A document with several labels counts as bad if one of them says so.
    """
    chosen = (
        labels.where("doc_id is not null and quality is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
    )
    rows = text_statistics(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    rows = where_computed(rows, ~fails_base_rules())
    features = [F.expr(value).cast("double").alias(name) for name, value in FEATURES.items()]
    found = [row.asDict() for row in rows.select("quality", *features).orderBy(F.xxhash64("doc_id"), "doc_id").collect()]
    return [row for row in found if row["quality"] == 0], [row for row in found if row["quality"] != 0]


def judge_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> DataFrame:
    """Add the text statistics, `base_failed` and `kept` to every document.

    The rules are learned from at most `sample_rows` labelled documents, which bounds
    what the driver receives; they are applied to all. Without usable labels only the base
    rules decide. NULL and empty texts have no words and fail. Every row comes back once.
    """
    rules = learn_rules(*labelled_statistics(documents, labels, sample_rows))
    kept = F.when(F.col("base_failed"), False)
    for rule in rules:
        kept = kept.when(reduce(Column.__and__, [condition.column() for condition in rule]), False)
    return text_statistics(documents).withColumn("base_failed", fails_base_rules()).withColumn("kept", kept.otherwise(True))
