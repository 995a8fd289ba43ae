"""The ready-made corpus queries, every column against a plain version.

All texts are made up for these tests.
"""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlake.llm import byte_bpe, exact_dedup, mixing, queries, token_counts, token_files

SCHEMA = "doc_id long, text string, source string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n", "a b", "A B", "É # $ |\n<x>\n<x>", "one two one two one two " * 30, "日本 語 😀\x1c|" * 60]
PROSE = [" ".join(f"{w}{(i * 7 + n) % 97}" for n, w in enumerate(["tree", "of", "river", "the"] * 25)) + "." for i in range(8)]
LINE = "A line that quite many documents share"
SHARED = [f"{p}\n  {LINE if i % 2 else LINE.upper()}\t\n{i}" for i, p in enumerate(PROSE[:5])]
NEAR = [PROSE[0] + " new", PROSE[0] + " new end", "x " + PROSE[1]]
TEXTS = [*ODD, *PROSE, *SHARED, *NEAR, PROSE[2].upper(), PROSE[2], "long " * 60_000]
SOURCES = ["b", "a", None, "a", "Z", "a"]
ROWS = [(i * 5 + 2, t, SOURCES[i % 6]) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(ROWS, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{path}/empty/documents.parquet")
    return path


def run(query, spark, folder) -> dict:
    """Rows by doc_id; an empty table must give none."""
    assert query(spark, f"{folder}/empty").count() == 0
    rows = query(spark, folder).collect()
    assert len(rows) == len(ROWS)
    return {r.doc_id: r for r in rows}


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lowered(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def test_exact_duplicates(spark, folder):
    groups = collections.defaultdict(list)
    for i, t, _ in ROWS:
        groups[lowered(t)].append(i)
    found = run(queries.exact_duplicates, spark, folder)
    for i, t, _ in ROWS:
        g, r = groups[lowered(t)], found[i]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(g), len(g), i == max(g), sha(lowered(t)))


def test_quality_verdicts(spark, folder):
    found = run(queries.quality_verdicts, spark, folder)
    for i, t, _ in ROWS:
        words, seen, dup_lines = WORD.findall(t or ""), set(), 0
        for line in (t or "").split("\n"):
            dup_lines += bool(WORD.search(line)) and line in seen
            seen.add(line)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        covered = {n + k for n, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), dup_lines, len(covered))
        r, failed = found[i], len(words) < 50 or 100 * len(covered) > 50 * len(words)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (*counts, failed)
        assert not (failed and r.kept)
    assert all(found[i].kept for i, t, _ in ROWS if t in PROSE)


def test_similar_document_groups(spark, folder):
    sets, leader = {}, {i: i for i, *_ in ROWS}
    for i, t, _ in ROWS:
        words = WORD.findall(lowered(t))
        sets[i] = set(zip(words, words[1:], words[2:])) or ({tuple(words)} if words else set())
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if leader[a] > leader[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                    leader[a], changed = leader[b], True
    found = run(queries.similar_document_groups, spark, folder)
    assert {i: (r.n_shingles, r.component_id) for i, r in found.items()} == {i: (len(sets[i]), leader[i]) for i in sets}


def test_token_digests(spark, folder):
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
        mergeable_ranks=byte_bpe.encoder(byte_bpe.read_rank_file(), byte_bpe.SPLIT_PATTERN).vocabulary.ranks,
    )
    found = run(queries.byte_bpe_round_trip, spark, folder)
    for i, t, _ in ROWS:
        ids = library.encode_ordinary(t or "")
        r = found[i]
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(t or ""))


def test_token_counts(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_proto=token_counts.read_model())
    found = run(queries.piece_token_counts, spark, folder)
    for i, t, _ in ROWS:
        n, r = len(library.encode(t or "")), found[i]
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((t or "").encode()), n, n > 4096)


def test_token_files(spark, folder):
    library, start = Tokenizer.from_str(token_files.read_tokenizer()), 0
    found = run(queries.word_token_files, spark, folder)
    for i, t, _ in ROWS:
        ids, r = [*library.encode(t or "", add_special_tokens=False).ids, 2], found[i]
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_balanced_shards(spark, folder):
    found, slots = run(queries.balanced_shards, spark, folder), collections.defaultdict(list)
    for i, t, _ in ROWS:
        data, r = (t or "").encode(), found[i]
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 1, zlib.crc32(data), "bytes", None)
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_source_mix(spark, folder):
    sizes = {i: len(WORD.findall(t or "")) for i, t, _ in ROWS}
    source_size = collections.Counter()
    for i, _, s in ROWS:
        source_size[s] += sizes[i]
    order = sorted(source_size, key=lambda s: (s is None, s or ""))
    weight, target, free = dict(zip(order, [5, 2, 1, 5])), {}, float(sum(sizes.values()))
    while any(over := [s for s in order if s not in target and free * weight[s] / sum(weight[o] for o in order if o not in target) > 3 * source_size[s]]):
        target |= {s: 3.0 * source_size[s] for s in over}
        free = sum(sizes.values()) - sum(target.values())
    rest = [s for s in order if s not in target]
    target |= {s: free * weight[s] / sum(weight[o] for o in rest) for s in rest}
    found, taken = run(queries.source_mix, spark, folder), collections.Counter()
    for i, _, s in ROWS:
        r = found[i]
        assert (r["size"], r.source_size) == (sizes[i], source_size[s]) and math.isclose(r.target, target[s])
        assert 0 <= r.taken <= 3 * sizes[i]
        taken[s] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in order)


def test_shared_line_removal(spark, folder):
    def key(line: str) -> str:
        return lowered(line.strip(" \t\n\v\f\r"))

    holders = collections.defaultdict(set)
    for i, t, _ in ROWS:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    found = run(queries.shared_line_removal, spark, folder)
    for i, t, _ in ROWS:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(h := holders[key(x)]) < 3 or i == max(h)]
        r = found[i]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))


def test_columns_with_clashing_names_are_kept(spark):
    names = ["_sha", "_id", "_copies", "_copy", "_COPY_", "size", "_kept_id"]
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumns({name: F.lit(name) for name in names})
    for result in (exact_dedup.drop_copies(docs), mixing.mix(docs)):
        assert result.columns == docs.columns
        assert result.select(*names).distinct().collect() == [tuple(names)]
