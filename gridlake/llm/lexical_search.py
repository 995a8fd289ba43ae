"""Ranked search for the documents that best match the terms of an item.

Each term has an impact list: the documents that hold it, by what it adds to their score.
The Best Position Algorithm reads an item's lists side by side from their tops.  For every
document it meets, it looks up the impacts and the places in all other lists directly.
The best position of a list is the last one before which all places have been seen, by
reading or by looking up.  A document not met yet can't score more than the impacts at the
best positions together.  The search ends when that is strictly below the k-th best score.

Documents are first reduced to counts of the terms that any item asks for.  Every task then
has impact lists of its own documents, and the best of all tasks are put together.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gridlake.llm.common import materialize

#: Documents whose impact lists are in memory at once, and their counted terms.
BLOCK_DOCUMENTS, BLOCK_COUNTS = 50_000, 5_000_000
#: Characters of the items that are searched for together.
ITEM_CHARS = 4_000_000
#: Places read in each list before the bound is first looked at.
FIRST_STEP = 32

#: ASCII letters in lower case, ASCII digits as they are, other ASCII as spaces.  The bytes of
#: all other characters stay, so a term is what stands between spaces.
TERM_BYTES = bytes(c if chr(c).isalnum() else 32 for c in range(128)).lower() + bytes(range(128, 256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order."""
    return (text or "").encode().translate(TERM_BYTES).split()


class ImpactLists:
    """The impact lists of a block of documents."""

    def __init__(self, ids: np.ndarray, document: np.ndarray, term: np.ndarray, impact: np.ndarray):
        rank = np.argsort(np.argsort(ids, kind="stable"), kind="stable")
        self.ids = np.sort(ids)
        document = rank[document]  # so that places sort like ids
        order = np.lexsort((document, -impact, term))
        self.document, self.impact, term = document[order], impact[order], term[order]
        self.terms, starts = np.unique(term, return_index=True)
        self.starts = np.append(starts, len(term))

    def best(self, wanted: np.ndarray, times: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents for terms that an item has so many times."""
        at = np.searchsorted(self.terms, wanted)
        held = at < len(self.terms)
        held[held] = self.terms[at[held]] == wanted[held]
        at, times = at[held], times[held]
        if not len(at):
            return np.zeros(0, dtype="i8"), np.zeros(0, dtype="i8")
        lengths = self.starts[at + 1] - self.starts[at]
        lists = np.arange(len(at))
        # one row for each list; a place after its end stays unseen and has no impact
        listed = np.zeros((len(at), lengths.max() + 1), dtype="i4")
        by_place = np.zeros(listed.shape, dtype="i8")
        by_document = np.zeros((len(at), len(self.ids)), dtype="i8")
        place_of = np.tile(lengths[:, None].astype("i4") + 1, len(self.ids))
        for i, (start, length) in enumerate(zip(self.starts[at], lengths)):
            document = self.document[start : start + length]
            listed[i, :length] = document
            by_place[i, :length] = by_document[i, document] = self.impact[start : start + length] * times[i]
            place_of[i, document] = np.arange(length)
        seen = np.zeros((len(at), lengths.max() + 3), dtype=bool)
        met = np.zeros(len(self.ids), dtype=bool)
        documents, scores = np.zeros(0, dtype="i8"), np.zeros(0, dtype="i8")
        unseen, step = np.zeros(len(at), dtype="i8"), FIRST_STEP
        while True:
            places = unseen[:, None] + np.arange(step)
            row, column = np.nonzero(places < lengths[:, None])
            new = np.zeros(len(met), dtype=bool)
            new[listed[row, places[row, column]]] = True
            new = np.flatnonzero(new & ~met)
            met[new] = True
            seen[lists[:, None], place_of[:, new]] = True
            seen[lists, lengths] = False
            documents = np.concatenate([documents, new])
            scores = np.concatenate([scores, by_document[:, new].sum(axis=0)])
            kept = np.lexsort((documents, -scores))[:k]
            documents, scores = documents[kept], scores[kept]
            unseen = np.argmin(seen, axis=1)
            last = np.where(unseen < lengths, by_place[lists, np.maximum(unseen - 1, 0)], 0)
            if not last.any() or (len(scores) == k and last.sum() < scores[-1]):
                break
            step *= 2
        found = scores > 0
        return self.ids[documents[found]], scores[found]


def count_terms(documents: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """doc_id, n (all terms of the text), and how often it has which of the ``known`` terms."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, found, times, ends = array("q"), array("i"), array("i"), array("i", [0])
            for text in batch.column(1):
                split = terms(text.as_py())
                counted = Counter(map(known.get, split))
                counted.pop(None, None)
                n.append(len(split))
                found.extend(counted.keys())
                times.extend(counted.values())
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(np.asarray(ends), np.asarray(x)) for x in (found, times)]
            columns = [batch.column(0), pa.array(np.asarray(n)), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    schema = "doc_id long, n long, terms array<int>, times array<int>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)


def _search(documents: DataFrame, items: list[Row], k: int) -> DataFrame:
    """The best documents of each task for the items: item, item_id, doc_id, score."""
    split = [Counter(terms(item.text)) for item in items]
    known = {term: i for i, term in enumerate(sorted(set().union(*split)))}
    wanted = [
        (np.array([known[t] for t in c], dtype="i8"), np.array(list(c.values()), dtype="i8")) for c in split
    ]
    counted = materialize(count_terms(documents, known))
    total, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(known), dtype="i8")
    # one row at most for each term of the items
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1)))

    def answers(ids: list[np.ndarray], n: list[np.ndarray], rows: list[tuple]) -> pa.RecordBatch:
        m = 75 + 25 * np.concatenate(n) * total // max(1, length)
        sizes, term, times = (np.concatenate(x) for x in zip(*rows))
        document = np.repeat(np.arange(len(m)), sizes)
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * m[document]))
        lists = ImpactLists(np.concatenate(ids), document, term, impact)
        found = [lists.best(*w, k) for w in wanted]
        item = np.repeat(np.arange(len(items)), [len(f) for f, _ in found])
        columns = [item, *(np.concatenate(x) for x in zip(*found))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["item", "doc_id", "score"])

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, n, rows, documents, counts = [], [], [], 0, 0
        for batch in batches:
            ids.append(batch.column(0).to_numpy())
            n.append(batch.column(1).to_numpy())
            terms, times = batch.column(2), batch.column(3)
            flat = [x.flatten().to_numpy().astype("i8") for x in (terms, times)]
            rows.append((terms.value_lengths().to_numpy(), *flat))
            documents, counts = documents + len(ids[-1]), counts + len(flat[0])
            if documents >= BLOCK_DOCUMENTS or counts >= BLOCK_COUNTS:
                yield answers(ids, n, rows)
                ids, n, rows, documents, counts = [], [], [], 0, 0
        if documents:
            yield answers(ids, n, rows)

    holding = counted.where("doc_id is not null and size(terms) > 0")
    best = holding.mapInArrow(search, "item long, doc_id long, score long")
    return best.withColumn("item_id", F.get(F.lit([item.item_id for item in items]), F.col("item").cast("int")))


def rank_documents(documents: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` documents that best match each item: item_id, rank (from 1), doc_id, score.

    ``documents``: doc_id, text.  ``items``: item_id, text.  Terms are runs of ASCII letters
    and digits and of all other characters beyond ASCII; only A-Z are lowered.  A document's score
    adds up what each term of the item gives, repeats included: more for rare terms and for
    frequent ones of the document, less for long documents.  Equal scores are ranked by doc_id.

    Null texts have no terms.  An item has fewer rows, or none, if fewer documents share a term
    with it.  Equal rows of ``items`` count once; different texts with the same item_id are ranked
    each by itself.  Documents with the same doc_id are ranked each by itself; those without one
    count in the statistics, but aren't returned.

    Items are few as a rule.  If they have more than ``ITEM_CHARS`` characters, the documents are
    searched several times, for a part of the items each time.
    """
    distinct = materialize(items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).distinct())
    chars = distinct.agg(F.sum(F.char_length("text") + 1)).first()[0] or 0
    groups = 1 + chars // ITEM_CHARS
    found = documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for group in range(groups):
        chosen = distinct.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        if not chosen:
            continue
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = _search(documents, chosen, k).withColumn("rank", F.row_number().over(order))
        found = found.unionByName(ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))
    return found
