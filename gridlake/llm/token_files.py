"""Token ids in files that give any token without decoding a block.

A segment holds the ids of several documents as *directly addressable codes*.
Each id is split into chunks of eight bits, lowest first.  Level 0 has the first
chunk of every id, level 1 the second chunk of those that need one, and so on.  A
bitmap for each level tells which ids continue, and a rank directory has the
number of continued ids before each block of the bitmap.  The place of an id's
next chunk is the number of continued ids before it: one directory entry and the
bits of part of one block.

The files are Parquet, with one segment in each row.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridlake.llm.common import materialize
from gridlake.llm.sharding import balanced_cuts, place
from gridlake.operators.dimensions import sized_broadcast

#: Ids in a segment, about; a document is never parted.
SEGMENT_IDS = 100_000
#: Segments are large rows: pages and row groups are closed by their bytes after any row, not
#: only after the usual hundred, as readers hold a whole page and a row group's columns at once.
LAYOUT = {"parquet.block.size": 4_000_000, "parquet.page.size.row.check.min": 1}
#: Bytes of text whose ids are written by one task, about, unless that makes too many tasks.
RANGE_BYTES = 32_000_000
MOST_RANGES = 20_000
#: Bits of a bitmap for each entry of the rank directory.
RANK_BITS = 512
#: Words whose ids a Python worker remembers at most (words of letters are worth more, as
#: others are made of them), and characters of the texts that are encoded together.
REMEMBERED, REMEMBERED_LETTERS = 500_000, 500_000
CHARS_AT_ONCE = 1_000_000
#: Texts that the tokenizers library encodes in one call; it keeps much besides their ids.
LIBRARY_TEXTS = 1000
#: Documents encoded at once.
ROWS_AT_ONCE = 1000

#: How byte-level tokenizers write bytes as characters: printable ones stand for themselves,
#: all others for the characters from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = dict(zip(sorted({*range(256)} - PRINTABLE), range(256, 512)))

LEVEL = "struct<chunks: binary, more: binary, ranks: binary>"
SEGMENT = (
    "part int, number int, doc_ids array<bigint>, starts array<bigint>, "
    f"n_ids bigint, levels array<{LEVEL}>"
)


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of an array of unsigned 32-bit ids."""
    levels = []
    while len(ids) or not levels:
        rest = ids >> 8
        more = rest > 0
        bits = np.packbits(more, bitorder="little")
        blocks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype="u4") if len(more) else []
        ranks = np.cumsum([0, *blocks], dtype="<u4")[:-1]
        chunks = (ids & 255).astype("u1")
        levels.append({"chunks": chunks.tobytes(), "more": bits.tobytes(), "ranks": ranks.tobytes()})
        ids = rest[more]
    return levels


def unpack(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, dtype="u4")
    for level in reversed(levels):
        chunks = np.frombuffer(level["chunks"], dtype="u1").astype("u4")
        more = np.unpackbits(np.frombuffer(level["more"], dtype="u1"), count=len(chunks), bitorder="little")
        chunks[more.astype(bool)] |= ids << 8
        ids = chunks
    return ids


def id_at(levels: list[dict[str, bytes]], at: int) -> int:
    """One id of a segment, read directly."""
    found = 0
    for depth, level in enumerate(levels):
        found |= level["chunks"][at] << (8 * depth)
        if not level["more"][at // 8] >> (at % 8) & 1:
            break
        block = at // RANK_BITS
        before = level["more"][block * RANK_BITS // 8 : at // 8 + 1]
        bits = int.from_bytes(before, "little") & ((1 << (at - block * RANK_BITS)) - 1)
        at = int.from_bytes(level["ranks"][4 * block : 4 * block + 4], "little") + bits.bit_count()
    return found


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    For byte-level tokenizers that drop white space and split letters from other
    characters, so that words between white space can be encoded by themselves.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has one task for each core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        alone = dict(zip(".,;:!?", self._ids(list(".,;:!?"))))
        a, big_a, *marked = self._ids(["a", "A", *(f"a{m}" for m in alone)])
        self.ignores_case = a == big_a
        #: Marks that are encoded by themselves at the end of a word.
        self.marks = {m: alone[m] for m, found in zip(alone, marked) if found == a + alone[m]} | {"": b""}
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, bytes] = {}
        self.letters: dict[str, bytes] = {}  # ids of words of letters only

    def _ids(self, texts: list[str]) -> Iterator[bytes]:
        for start in range(0, len(texts), LIBRARY_TEXTS):
            some = texts[start : start + LIBRARY_TEXTS]
            for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False):
                yield np.array(e.ids, dtype="<u4").tobytes()

    def _letter_ids(self, word: str) -> bytes:
        """Ids of a word of letters, straight from the tokenizer's model."""
        if not (self.ignores_case and word.isascii()):
            word = self.tokenizer.normalizer.normalize_str(word) if self.tokenizer.normalizer else word
            if not word.isalpha():
                return next(self._ids([word]))
            word = word.encode().decode("latin-1").translate(BYTE_CHARACTERS)
        return array("I", [token.id for token in self.tokenizer.model.tokenize(word)]).tobytes()

    def learn(self, words: Iterable[str]) -> None:
        """Remember the ids of new words."""
        other = []
        for word in words:
            mark = word[-1] if word[-1] in self.marks else ""
            core = word[:-1] if mark else word
            if not core.isalpha():
                other.append(word)
                continue
            core = core.lower() if self.ignores_case and core.isascii() else core
            if core not in self.letters:
                self.letters[core] = self._letter_ids(core)
            self.known[word] = self.letters[core] + self.marks[mark]
        self.known.update(zip(other, self._ids(other)))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        # Python also splits at four separators that the library takes for symbols
        odd = {i for i, t in enumerate(texts) if any(c in t for c in "\x1c\x1d\x1e\x1f")}
        split = [t.split() if i not in odd else [] for i, t in enumerate(texts)]
        if len(self.known) > REMEMBERED:
            self.known = {}
        if len(self.letters) > REMEMBERED_LETTERS:
            self.forget()
        self.learn(set(chain.from_iterable(split)).difference(self.known))
        whole = self._ids([texts[i] for i in sorted(odd)])
        for i, found in enumerate(split):
            yield next(whole) if i in odd else b"".join(map(self.known.__getitem__, found))

    def encode_stream(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids as little-endian 32-bit integers, a bounded part of the texts at a time."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text or "")
            size += len(waiting[-1])
            if size >= CHARS_AT_ONCE:
                yield from self.encode(waiting)
                waiting, size = [], 0
        yield from self.encode(waiting)


@lru_cache(maxsize=2)
def word_encoder(tokenizer: str) -> WordEncoder:
    """One encoder for each Python worker and tokenizer."""
    return WordEncoder(tokenizer)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer file's content; by default the 49 thousand words in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoded_rows(
    batches: Iterable[pa.RecordBatch], tokenizer: str, end_id: int
) -> Iterator[tuple[int, int, bytes]]:
    """part, doc_id and text to part, doc_id and ids: those of the text and ``end_id``."""
    encoder, end = word_encoder(tokenizer), np.array([end_id], dtype="<u4").tobytes()
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            part, doc_id, texts = batch.slice(start, ROWS_AT_ONCE).columns
            ids = encoder.encode_stream(t.as_py() for t in texts)
            yield from zip(part.to_pylist(), doc_id.to_pylist(), (i + end for i in ids))
    encoder.forget()  # the worker lives on, with other tasks


def _segments(rows: Iterable[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
    """Segments of sorted rows (part, doc_id, ids)."""
    part, number, doc_ids, ids, size = None, 0, [], [], 0

    def segment() -> pa.RecordBatch:
        row = {
            "part": part,
            "number": number,
            "doc_ids": doc_ids,
            "starts": np.cumsum([0, *map(len, ids)]) // 4,
            "n_ids": size // 4,
            "levels": pack(np.frombuffer(b"".join(ids), dtype="<u4")),
        }
        level = pa.struct([(k, pa.binary()) for k in ("chunks", "more", "ranks")])
        types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.list_(level)]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))

    for at, doc_id, found in rows:
        if doc_ids and (at != part or size >= 4 * SEGMENT_IDS):
            yield segment()
            number, doc_ids, ids, size = (number + 1 if at == part else 0), [], [], 0
        part, size = at, size + len(found)
        doc_ids.append(doc_id)
        ids.append(found)
    if doc_ids:
        yield segment()


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all texts to ``path``, in ascending order of doc_id.

    Null texts count as empty; each document has ``end_id`` at its end.  A null
    doc_id comes first.  Rows with the same doc_id are all written, side by side in any
    order.  An empty table gives files without documents.
    """
    first = F.coalesce("doc_id", F.lit(-(2**63))).cast("long").alias("key")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size")
    sizes = materialize(documents.select(first, size))
    total = sizes.agg(F.sum("size")).first()[0] or 0
    ranges = min(MOST_RANGES, 1 + total // RANGE_BYTES)
    cuts = [key for key, _ in balanced_cuts(sizes, ranges)]
    placed = documents.select(
        place(first, np.array(cuts, dtype="int64")).alias("part"), "doc_id", "text"
    )
    in_order = placed.repartition(len(cuts) + 1, "part").sortWithinPartitions("part", "doc_id")

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _segments(encoded_rows(batches, tokenizer, end_id))

    in_order.mapInArrow(segments, SEGMENT).write.options(**LAYOUT).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start, ids (little-endian 32-bit).

    ``start`` is the number of ids of all documents before.
    """
    files = spark.read.schema(SEGMENT).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))
    before = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum("n_ids").over(before), F.lit(0))
    starts = files.select("part", "number", inside.alias("inside")).join(parts, "part")
    starts = starts.select("part", "number", (F.col("part_start") + F.col("inside")).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                s = batch.slice(row, 1).to_pylist()[0]
                ids, starts = unpack(s["levels"]).astype("<u4"), s["starts"]
                parts = (ids[a:b].tobytes() for a, b in zip(starts, starts[1:]))
                begin = pa.array(np.array(starts[:-1], dtype="int64") + s["start"])
                columns = [pa.array(s["doc_ids"], pa.int64()), begin, pa.array(parts, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "ids"])

    located = files.join(sized_broadcast(starts, files.count()), ["part", "number"])
    return located.select("start", "doc_ids", "starts", "levels").mapInArrow(
        read, "doc_id bigint, start bigint, ids binary"
    )
