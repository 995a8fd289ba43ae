"""Vector codes, vector search and lexical search against plain versions.

All vectors and texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from gridlake.llm import lexical_search, vector_codes, vector_search

INF, NAN = float("inf"), float("nan")
SCHEMA = "vec_id long, embedding array<float>, label int, code string, block int"


def vector_rows(n: int, length: int) -> list[tuple]:
    r = np.random.default_rng(n)
    made = r.normal(0, 0.2, (n, length)).astype("f4")
    made[n // 2 : n // 2 + n // 4] = made[0]  # a large group of equal vectors
    rows = [(7 * i, v.tolist(), None if i % 5 == 0 else i % 3, "x", 1) for i, v in enumerate(made)]
    odd = [None, [], [None] * length, [NAN] * length, [INF] + [0.0] * (length - 1), [0.5] * (length + 1)]
    return rows + [(7 * (n + i), v, 1, None, None) for i, v in enumerate(odd)]


def integer_rows(rows: list[tuple], length: int) -> dict[int, tuple[list[int], int | None]]:
    good = {}
    for i, v, label, *_ in rows:
        if v and len(v) == length and all(x is not None and math.isfinite(x) for x in v):
            good[i] = [math.floor(1024 * x) for x in v], label
    return good


@pytest.mark.parametrize("n, length", [(900, 8), (300, 10), (100, 4)])
def test_codes_match_plain_quantisation(spark, n, length):
    rows = vector_rows(n, length)
    good = integer_rows(rows, length)
    ids = sorted(good)
    x = np.array([good[i][0] for i in ids], dtype="i8")
    x = np.pad(x, ((0, 0), (0, -length % 4))).reshape(len(ids), 4, -1)
    books = x[:256].swapaxes(0, 1).copy()

    def assign():
        return [((x[:, p, None] - books[p]) ** 2).sum(2) for p in range(4)]

    for _ in range(4):
        nearest = [d.argmin(1) for d in assign()]
        for p in range(4):
            for e in set(nearest[p].tolist()):
                books[p][e] = x[nearest[p] == e, p].sum(0) // (nearest[p] == e).sum()
    found = assign()
    errors = sum(d.min(1) for d in found).tolist()
    by_label = Counter()
    for i, e in zip(ids, errors):
        by_label[good[i][1]] += e
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    expected = [
        (i, "".join(f"{d[row].argmin():02x}" for d in found), errors[row], by_label[good[i][1]], digest)
        for row, i in enumerate(ids)
    ]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, vector_codes.compress(vectors).collect())) == expected


@pytest.mark.parametrize("n, blocks", [(900, 4), (60, 1), (4, 1)])
def test_search_matches_all_scores(spark, monkeypatch, n, blocks):
    monkeypatch.setattr(vector_search, "LEAST_ROWS", n // blocks)
    rows = vector_rows(n, 6)
    good = {i: np.array(v) for i, (v, _) in integer_rows(rows, 6).items()}
    vectors = spark.createDataFrame(rows, SCHEMA)
    expected = []
    for q in (i for i in good if i % 2 == 0):
        best = sorted((-int(v @ good[q]), i) for i, v in good.items() if i != q)[:10]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    got = vector_search.top_scores(vectors, vectors.vec_id % 2 == 0, 10)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_search_stops_before_it_has_read_the_lists():
    ids = np.arange(20_000)
    vectors = np.zeros((20_000, 2), dtype="i8")
    vectors[:, 0] = ids
    lists = vector_search.SortedLists(ids, vectors)
    lists.lists[1000:-1000] = -1  # places that the search must not read
    found, scores = lists.best(-1, np.array([3, 0]), 5)
    assert found.tolist() == [19_999, 19_998, 19_997, 19_996, 19_995] and scores[0] == 3 * 19_999


def test_a_query_of_zeros_ranks_by_id(spark):
    vectors = spark.createDataFrame([(i, [float(i > 0), 1.0 * i]) for i in range(5)], "vec_id long, embedding array<float>")
    got = vector_search.top_scores(vectors, vectors.vec_id == 0, 3).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 1, 0), (0, 2, 2, 0), (0, 3, 3, 0)]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def search_tables() -> tuple[list[tuple], list[tuple]]:
    r = random.Random(2)
    names = [f"w{i}" for i in range(120)] + ["Éa", "日本", "the", "the", "the"]
    made = [" ".join(r.choices(names, k=r.randrange(1, 150))) for _ in range(300)]
    odd = [None, "", " -- ", "É", "the_the;THE", "w1 " * 30_000, "a\x7fb\x00c d"]
    documents = [(3 * i, t, "s") for i, t in enumerate([*made, *made[:90], *[made[3]] * 150, *odd])]
    items = [(i, t, 0) for i, t in enumerate([*made[:12], None, "", "unheard", "The w1 w1 W1", "É éa", "d a"])]
    return documents, items


@pytest.mark.parametrize("block", [37, 50_000])
def test_ranking_matches_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(lexical_search, "FIRST_STEP", 2)
    documents, items = search_tables()
    split = {i: Counter(plain_terms(t)) for i, t, _ in documents}
    total, length = sum(bool(c) for c in split.values()), sum(sum(c.values()) for c in split.values())
    df = Counter(t for c in split.values() for t in c)
    expected = []
    for item, text, _ in items:
        scores = []
        for i, c in split.items():
            m = 75 + 25 * sum(c.values()) * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in plain_terms(text)
                if c[t]
            )
            scores += [(-score, i)] if score else []
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:20], 1)]
    docs = spark.createDataFrame([*documents], "doc_id long, text string, item string").repartition(3)
    found = lexical_search.rank_documents(docs, spark.createDataFrame(items, "item_id long, text string, rank int"), 20)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_many_items_are_searched_in_groups(spark, monkeypatch):
    documents, items = search_tables()
    docs = spark.createDataFrame(documents, "doc_id long, text string, source string")
    asked = spark.createDataFrame([i[:2] for i in items], "item_id long, text string")
    at_once = lexical_search.rank_documents(docs, asked.unionByName(asked), 5)
    monkeypatch.setattr(lexical_search, "ITEM_CHARS", 2000)
    in_groups = lexical_search.rank_documents(docs, asked, 5)
    assert sorted(map(tuple, at_once.collect())) == sorted(map(tuple, in_groups.collect()))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert vector_codes.compress(none).count() == 0
    assert vector_search.top_scores(none, none.vec_id == 0, 3).count() == 0
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.rank_documents(docs, items, 3).count() == 0
    assert lexical_search.rank_documents(items.withColumnRenamed("item_id", "doc_id"), items.where("false"), 3).count() == 0
