"""Quality rules as a short-circuit cascade.

A document is dropped if any rule rejects it, so the order of the rules changes
only how long it takes.  Each rule is timed on a sample of the documents, which
also tells how many it rejects.  Rules then run in the order of rejections per
second: cheap rules that reject much come first, and expensive rules see only
the documents that are left.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.llm.common import materialize, words

#: Documents in the sample that the order of the rules is taken from, about.
SAMPLE_DOCUMENTS = 2000

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(pattern)).cast("long")


def word_count(text: Column) -> Column:
    return _count(text, WORD)


def word_chars(text: Column) -> Column:
    """Characters in words, that is all but white space."""
    return F.char_length(F.coalesce(text, F.lit(""))) - _count(text, SPACE)


def symbol_count(text: Column) -> Column:
    """Characters of ``#*$%&|<>``."""
    return _count(text, SYMBOL)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(WORD))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def repeated_words(text: Column) -> Column:
    """Words that stand in a window of three words found twice or more in the text.

    Windows are told apart by 64-bit digests.
    """

    def digests(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(w) - 3, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))

    def of_equal(a: Column, b: Column) -> Column:
        both = F.array(a["at"], b["at"])
        return F.when(a["digest"] == b["digest"], both).otherwise(F.array().cast("array<int>"))

    def covered(d: Column) -> Column:
        placed = F.transform(d, lambda x, i: F.struct(x.alias("digest"), i.alias("at")))
        # equal windows are neighbours once sorted
        starts = let(
            F.sort_array(placed),
            lambda s: F.flatten(F.zip_with(F.slice(s, 1, F.size(s) - 1), F.slice(s, 2, F.size(s)), of_equal)),
        )
        places = F.flatten(F.transform(starts, lambda at: F.array(at, at + 1, at + 2)))
        return F.size(F.array_distinct(places))

    return let(
        let(words(text), digests),
        lambda d: F.when(F.size(F.array_distinct(d)) == F.size(d), F.lit(0)).otherwise(covered(d)),
    ).cast("long")


#: What rules can ask about a text.  A measure is computed only if a rule needs it.
MEASURES: dict[str, Callable[[Column], Column]] = {
    "n_words": word_count,
    "word_chars": word_chars,
    "n_symbols": symbol_count,
    "n_dup_lines": repeated_lines,
    "n_repeat_words": repeated_words,
    "n_lines": lambda text: F.size(F.split(F.coalesce(text, F.lit("")), "\n")),
    "n_capitals": lambda text: _count(text, r"\p{Lu}"),
    "n_chars": lambda text: F.char_length(F.coalesce(text, F.lit(""))),
}


def measures(text: Column) -> dict[str, Column]:
    """All measures of a text; only those that are used get computed."""
    return {name: measure(text) for name, measure in MEASURES.items()}


@dataclass(frozen=True)
class Rule:
    """A name, and a condition on measures that rejects a document."""

    name: str
    rejects: Callable[[dict[str, Column]], Column]


#: What every document must have: enough words, and not the same ones over and over.
BASE_RULES = (
    Rule("too short", lambda m: m["n_words"] < 50),
    Rule("repeats itself", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]),
)

#: Signs of tables, markup, shouting and boilerplate instead of prose.
PROSE_RULES = (
    Rule("symbols", lambda m: 10 * m["n_symbols"] > m["n_words"]),
    Rule("short words", lambda m: m["word_chars"] < 3 * m["n_words"]),
    Rule("long words", lambda m: m["word_chars"] > 12 * m["n_words"]),
    Rule("capitals", lambda m: 3 * m["n_capitals"] > m["n_chars"]),
    Rule("repeated lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
)


def order_rules(documents: DataFrame, rules: tuple[Rule, ...]) -> list[Rule]:
    """``rules`` by rejections per second on a sample, most first."""
    n = documents.count()
    if not n:
        return list(rules)
    share = min(1.0, SAMPLE_DOCUMENTS / n)
    sample = materialize(documents.select("text").sample(share, seed=1))
    gain = {}
    for rule in rules:
        rejected = F.sum(rule.rejects(measures(F.col("text"))).cast("int"))
        start = time.perf_counter()
        found = sample.agg(rejected).first()[0] or 0
        gain[rule] = found / (time.perf_counter() - start)
    return sorted(rules, key=gain.__getitem__, reverse=True)


def passes(values: dict[str, Column], rules: list[Rule]) -> Column:
    """Whether no rule rejects a text; later rules run only if earlier ones don't."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(values), F.lit(False)).otherwise(verdict)
    return verdict


def good_documents(
    documents: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + PROSE_RULES
) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    A null text has no words.  An empty table stays empty.
    """
    return documents.where(passes(measures(F.col("text")), order_rules(documents, rules)))
