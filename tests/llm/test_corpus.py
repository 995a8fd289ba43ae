"""Corpus operations against plain Python versions, on small tables with odd rows.

All texts and pages are made up for these tests.
"""

from __future__ import annotations

import collections
import hashlib
import random
import re
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
import sentencepiece
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from gridlake.llm import (
    byte_bpe,
    exact_dedup,
    html_text,
    line_dedup,
    mixing,
    ngram_join,
    quality_rules,
    sharding,
    token_counts,
    token_files,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n", "É", "\x1c a\x1db", "One two", "one TWO", "a", "<|endoftext|> x", "ab" * 5000, "日本 語 😀 " * 40]


def texts() -> list[str | None]:
    r = random.Random(5)
    names = [f"w{i}" for i in range(300)]
    made = [" ".join(r.choices(names, k=r.randrange(3, 200))) for _ in range(40)]
    shared = "\n  A line that many documents share  \n"
    near = [" ".join("new" if r.random() < 0.01 else w for w in made[0].split()) for _ in range(12)]
    return ODD + made + made[:7] + [m.upper() for m in made[5:9]] + [m + shared + m for m in made[:6]] + near


@pytest.fixture(scope="module")
def rows():
    sources = ["b", "a", None, "a", "Z", "a"]
    return [(i * 3, t, "en", sources[i % 6], len(t or ""), "no", 7) for i, t in enumerate(texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def lowered(text: str | None) -> str:
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("digest", [F.xxhash64, lambda c: F.pmod(F.xxhash64(c), F.lit(5))])
def test_exact_groups_also_with_a_digest_that_clashes(docs, rows, digest):
    groups = collections.defaultdict(list)
    for row in rows:
        groups[lowered(row[1])].append(row[0])
    expected = [
        (i, max(g := groups[lowered(t)]), len(g), i == max(g), hashlib.sha256(lowered(t).encode()).hexdigest())
        for i, t, *_ in rows
    ]
    assert sorted(map(tuple, exact_dedup.exact_groups(docs, digest).collect())) == expected


def test_dropped_copies_include_repeated_rows(docs, rows):
    kept = exact_dedup.drop_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert kept.count() == len({lowered(t) for _, t, *_ in rows})


def test_quality_counts_and_order_of_rules(docs, rows):
    m = quality_rules.measures(F.col("text"))
    got = docs.select("doc_id", m["n_words"], m["word_chars"], m["n_dup_lines"], m["n_repeat_words"])
    for i, *found in got.collect():
        text = rows[i // 3][1] or ""
        w = WORD.findall(text)
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        covered = {j + k for j, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert found == [len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered)]
    rules = quality_rules.BASE_RULES + quality_rules.PROSE_RULES
    good = {r.doc_id for r in quality_rules.good_documents(docs).collect()}
    backwards = quality_rules.passes(m, list(reversed(rules)))
    assert good == {r.doc_id for r in docs.where(backwards).collect()}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_groups_match_all_pairs(docs, rows, words, percent):
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").encode().lower().split()
        runs = range(max(1, len(w) - words + 1))
        sets[i] = {tuple(w[j : j + words]) for j in runs} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = sorted(map(tuple, ngram_join.similar_groups(docs, words, percent).collect()))
    assert got == [(i, len(s), group[i]) for i, s in sorted(sets.items())]


def test_pipeline_drops_copies_with_a_few_new_words(spark):
    words = [f"w{i}" for i in range(200)]
    edited = ["new" if i % 50 == 25 else w for i, w in enumerate(words)]  # 81 % of five-word runs, 89 % of three
    other = ["new" if i % 25 == 12 else w for i, w in enumerate(words)]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate([words, edited, other])], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2}


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_sets_share_a_key_without_their_most_common_ones(words, percent):
    r = random.Random(8)
    pairs = []
    for _ in range(300):
        text = [f"w{r.randrange(400)}" for _ in range(r.randrange(5, 600))]
        changed = r.choice([0.005, 0.01, 0.02])
        near = ["new" if r.random() < changed else w for w in text][: len(text) - r.randrange(1 + len(text) // 25)]
        pairs.append([ngram_join.shingles(" ".join(t), words) for t in (text, near)])
    keys = [[ngram_join.shared_keys(s, percent) for s in pair] for pair in pairs]
    n = collections.Counter(int(k) for pair in keys for side in pair for _, c in side for k in c)
    # made up so that some of the keys that a pair shares are the most common of all
    n.update({k: r.randrange(9) for k in n})

    def telling(classes):
        return {k for extra, c in classes for k in sorted(map(int, c), key=lambda k: (-n[k], k))[extra:]}

    similar = 0
    for (a, b), (left, right) in zip(pairs, keys):
        both = len(np.intersect1d(a, b))
        if 100 * both >= percent * (len(a) + len(b) - both) and both < max(len(a), len(b)):
            similar += 1
            assert telling(left) & telling(right)
    assert similar > 20


def test_comparing_cuts_finds_links_across_them():
    runs = np.arange(1, 200, dtype="u8")
    assert ngram_join.linking_pairs([runs, runs[1:]], [0, 1], 90) == [(0, 1)]


def test_byte_bpe_equals_the_library_and_decodes():
    e = byte_bpe.encoder(byte_bpe.read_rank_file(), byte_bpe.SPLIT_PATTERN)
    library = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=e.vocabulary.ranks, special_tokens={}
    )
    found = list(e.encode_stream(texts()))
    assert found == [library.encode_ordinary(t or "") for t in texts()]
    assert [e.decode(ids) for ids in found] == [(t or "").encode() for t in texts()]


def test_one_python_step_encodes_and_decodes(docs, rows):
    found = byte_bpe.encode_and_decode(docs, byte_bpe.read_rank_file())
    plan = found.select(F.sha2("data", 256), F.size("ids"), "lang")._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall("MapInArrow|ArrowEvalPython", plan)) == 1
    told = {r.doc_id: (r.source, bytes(r.data)) for r in found.collect()}
    assert told == {r[0]: (r[3], (r[1] or "").encode()) for r in rows}


def test_pieces_met_again_are_remembered(monkeypatch):
    monkeypatch.setattr(byte_bpe, "PIECES", 100)
    e = byte_bpe.Encoder(byte_bpe.read_rank_file(), byte_bpe.SPLIT_PATTERN)
    for i in range(100):
        assert [*map(e.decode, e.encode_stream([f"often w{i}"]))] == [f"often w{i}".encode()]
        assert "often" in e.known and len(e.known) + len(e.earlier) <= 100


def test_edits_keep_what_lies_apart():
    v = byte_bpe.encoder(byte_bpe.read_rank_file(), byte_bpe.SPLIT_PATTERN).vocabulary
    r = random.Random(3)
    for _ in range(30):
        data = bytes(r.choices(b"the anion", k=r.randrange(600)))
        start = r.randrange(len(data) + 1)
        table = byte_bpe.PrefixTable(v, data)
        table.replace(start, min(len(data), start + 2), b"he")
        fresh = byte_bpe.PrefixTable(v, data[:start] + b"he" + data[start + 2 :])
        assert table.last == fresh.last and table.tokens() == v.merge(fresh.data)


def test_token_counts_equal_the_library():
    model = token_counts.read_model()
    library, c = sentencepiece.SentencePieceProcessor(model_proto=model), token_counts.counter(model)
    assert [c.count(t) for t in texts()] == [len(library.encode(t or "")) for t in texts()]


def test_documents_move_to_their_shard_in_order(docs, rows):
    placed = sharding.shard(docs, 3).withColumn("task", F.spark_partition_id()).collect()
    assert {r.doc_id: r.text for r in placed} == {r.doc_id: r.text for r in docs.collect()}
    assert all(r.task == r.shard for r in placed)
    for number in range(3):
        assert [r.slot for r in placed if r.shard == number] == list(range(sum(r.shard == number for r in placed)))


def test_histogram_looks_boundaries_up_in_sorted_keys(spark):
    keys = spark.range(0, 1000, 1, 4).select((F.col("id") * 7 % 1000).alias("key"), F.lit(2).cast("long").alias("size"))
    found = sharding.histogram(keys.sortWithinPartitions("key"), np.array([0, 10, 10, 400, 2000]))
    assert {tuple(r) for r in found.collect()} == {(1, 20, 10), (3, 780, 390), (4, 1200, 600)}


def test_shards_are_even_and_numbered_without_gaps(docs, rows):
    slots, sizes = collections.defaultdict(list), collections.Counter()
    for r in sharding.shard(docs, 3).collect():
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(len((t or "").encode()) + 1 for _, t, *_ in rows)


def test_token_files_have_small_row_groups(spark, scratch_dir):
    """A reader holds a row group's columns at once, so many ids in one file must be parted."""
    # made-up texts of 60,000 numbers each
    text = "concat_ws(' ', transform(sequence(1, 60000), x -> cast(pmod(hash(x, id), 1000) as string)))"
    docs = spark.range(80).selectExpr("id as doc_id", f"{text} as text")
    token_files.write_token_files(docs, f"{scratch_dir}/many", token_files.read_tokenizer(), 2)
    files = [pq.ParquetFile(f).metadata for f in Path(f"{scratch_dir}/many").glob("*.parquet")]
    sizes = [f.row_group(i).total_byte_size for f in files for i in range(f.num_row_groups)]
    assert sum(sizes) > 24_000_000 and max(sizes) < 2 * token_files.LAYOUT["parquet.block.size"]
    assert token_files.read_token_files(spark, f"{scratch_dir}/many").count() == 80


def test_token_files_read_back_equal(spark, docs, rows, scratch_dir):
    tokenizer = token_files.read_tokenizer()
    token_files.write_token_files(docs, f"{scratch_dir}/ids", tokenizer, 2)
    library, start = Tokenizer.from_str(tokenizer), 0
    read = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch_dir}/ids").collect()}
    for i, t, *_ in rows:
        ids = [*library.encode(t or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(read[i].ids, dtype="<u4").tolist() == ids and read[i].start == start
        start += len(ids)


def test_single_ids_are_read_directly():
    ids = np.random.default_rng(1).integers(0, 70_000, 3000).astype("u4")
    levels = token_files.pack(ids)
    assert token_files.unpack(levels).tolist() == ids.tolist()
    assert [token_files.id_at(levels, i) for i in range(3000)] == ids.tolist()


def test_mix_meets_its_targets(docs):
    plan = mixing.mixing_plan(docs).collect()
    taken, target = collections.Counter(), {}
    for r in plan:
        taken[r.source] += r.epochs * r["size"] + r.extra
        target[r.source] = r.target
        assert r.epochs * r["size"] + r.extra <= 3 * r["size"]
    assert all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in plan))


def test_mix_takes_whole_documents_nearest_to_the_targets(docs, rows):
    plan, text = mixing.mixing_plan(docs).collect(), {i: t for i, t, *_ in rows}
    mixed, copies = collections.Counter(), collections.Counter()
    for r in mixing.mix(docs).collect():
        assert r.text == text[r.doc_id] and r.n_chars == len(r.text)
        mixed[r.source] += len(WORD.findall(r.text))
        copies[r.doc_id] += 1
    on_cut = {r.source: r["size"] for r in plan if 0 < r.extra < r["size"]}
    assert on_cut and max(copies.values()) <= 3
    for r in plan:
        assert abs(mixed[r.source] - r.target) <= on_cut.get(r.source, 0) / 2 + 1
        if r["size"] and r.extra in (0, r["size"]):
            assert copies[r.doc_id] == r.epochs + (r.extra > 0)


def test_shared_lines_stay_once(docs, rows):
    def key(line: str) -> str:
        return lowered(line.strip(" \t\n\x0b\f\r"))

    held = collections.defaultdict(set)
    for i, t, *_ in rows:
        for line in (t or "").split("\n"):
            held[key(line)].add(i)
    for r in line_dedup.drop_shared_lines(docs).collect():
        lines = (rows[r.doc_id // 3][1] or "").split("\n")
        common = [len(key(x)) >= 20 and len(held[key(x)]) >= 3 and max(held[key(x)]) != r.doc_id for x in lines]
        assert r.text == "\n".join(x for x, c in zip(lines, common) if not c)
        assert (r.n_lines, r.n_dropped) == (len(lines), sum(common))


def test_labeller_on_held_out_pages(spark):
    def page(i: int) -> str:
        body = "".join(f"<p>Text {i} of <b>part</b> {j} &amp; more\n words." for j in range(i % 7 + 1))
        return (
            f"<title>t</title><nav><a href='/'>Menu {i}</a></nav><div class='ad'>Buy {i}</div>"
            f"<article><h1>Head {i}</h1>{body}</article><script>x<1</script><footer>Foot {i}</footer>"
        )

    made = [(i, "u", page(i)) for i in range(60)]
    pages = spark.createDataFrame([*made, (98, None, None), (99, "u", "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.main_text(pages).collect()}
    assert found.pop(98) == found.pop(99) == ""
    for i, text in found.items():
        blocks = [f"Text {i} of part {j} & more words." for j in range(i % 7 + 1)]
        assert text == "\n\n".join([f"Head {i}", *blocks])


def test_labeller_learns_from_the_end_of_long_pages(spark):
    body = "".join(f"<p>Text {j}" for j in range(200))
    replies = "".join(f"<div>Reply {j}</div>" for j in range(60))
    made = [(i, f"u{i}", f"<article>{body}</article><div class='comments'>{replies}</div>") for i in range(40)]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    expected = "\n\n".join(f"Text {j}" for j in range(200))
    assert {r.text for r in html_text.main_text(pages).collect()} == {expected}


def test_articles_survive_heads_and_drawings_without_an_end(spark):
    page = "<html><head><title>t</title><style>x{{}}</style>{}<nav>Menu</nav><article><p>One {}<svg><path d='1'>{}<p>Two</article>"
    made = [(i, "u", page.format("<body>" if i % 2 else "", i, "</svg>" if i % 3 else "")) for i in range(40)]
    pages = spark.createDataFrame(made, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in html_text.main_text(pages).collect()} == {i: f"One {i}\n\nTwo" for i in range(40)}


def test_labeller_without_telling_names():
    r = random.Random(4)

    def page(named: bool) -> tuple[str, str]:
        text = [" ".join(r.choices("river stone light winter field bridge".split(), k=r.randrange(15, 40))) for _ in range(4)]
        menu = "".join(f"<li>{w}</li>" for w in r.sample("Home News Sport About Contact Login".split(), 4))
        a, b, c = ("nav", "article", "footer") if named else ("div", "div", "div")
        body = "".join(f"<p>{t}</p>" for t in text)
        return f"<{a}><ul>{menu}</ul></{a}><{b}>{body}</{b}><{c}><p>All rights reserved</p></{c}>", "\n\n".join(text)

    seen = [html_text.blocks(page(True)[0]) for _ in range(150)]
    labels = [np.array([html_text.hint(names) for _, names in b]) for b in seen]
    labeller = html_text.Labeller()
    vectors = [html_text.page_vectors(x) for b in seen for x in (b, html_text.without_hints(b))]
    labeller.train(vectors, [x for x in labels for _ in range(2)])
    held_out = [page(False) for _ in range(50)]
    found = [html_text.blocks(html) for html, _ in held_out]
    kept = labeller.label([html_text.page_vectors(b) for b in found])
    right = ["\n\n".join(t for (t, _), k in zip(b, keep) if k) == text for b, keep, (_, text) in zip(found, kept, held_out)]
    assert np.mean(right) >= 0.95


def test_empty_tables(docs, spark):
    none = docs.where("false")
    for result in (
        exact_dedup.exact_groups(none),
        ngram_join.similar_groups(none),
        sharding.shard(none, 4),
        mixing.mix(none),
        line_dedup.drop_shared_lines(none),
        quality_rules.good_documents(none),
        html_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")),
    ):
        assert result.count() == 0
