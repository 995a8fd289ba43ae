"""Byte-level BPE encoding and decoding with a table of last tokens.

A byte-pair encoding is a chain of tokens in which every adjacent pair is
*stable*: merging the bytes of both together gives the same two tokens again.
For each prefix of the input exactly one last token continues a stable chain,
so one token per prefix describes the encodings of all prefixes.  The table

* grows by exact appends: earlier entries never change, and
* needs new entries only near an edit: an entry depends on as many bytes as the
  longest token has, so once that many entries in a row are as before, all later
  ones are as before too.

The candidates for a prefix are the tokens that are its suffixes.  The longest one
follows from a state that is carried from byte to byte, the longest suffix with which a
token begins; links lead from each token to the next shorter one.

Text is first cut into pieces by the tokenizer's split pattern, and each piece
is encoded by itself.  Frequent pieces are remembered, within a bound.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

#: The split pattern of the published byte-level vocabularies with 50 thousand
#: tokens.  ``regex`` may know letters of a newer Unicode version than another
#: tokenizer library does; only texts with such letters are split differently.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: The same pattern for ASCII texts, which the standard library splits faster.
ASCII_PATTERN = SPLIT_PATTERN.replace(r"\p{L}", "A-Za-z").replace(r"\p{N}", "0-9")
ASCII_PATTERN = ASCII_PATTERN.replace(" ?A-Za-z+", " ?[A-Za-z]+").replace(" ?0-9+", " ?[0-9]+")

#: Pairs of tokens and steps between states that a Python worker remembers at most.
REMEMBERED = 300_000
#: Encoded pieces that it remembers at most, about 150 bytes each.
PIECES = 1_000_000
#: Texts are encoded together up to this many characters.
CHARS_AT_ONCE = 1_000_000


class Vocabulary:
    """The tokens of a rank file (base64 bytes and a rank on each line)."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.lengths = {rank: len(token) for rank, token in self.tokens.items()}
        self.beginnings = {token[:i] for token in self.ranks for i in range(len(token) + 1)}
        self.shorter = {rank: self.longest_suffix(token[1:]) for rank, token in self.tokens.items()}
        #: By a state and the next byte: the state after it and the longest token that ends there.
        self.steps: dict[bytes, tuple[bytes, int | None]] = {}
        #: Whether a pair of tokens is stable, by first * len(tokens) + second; the
        #: number after the last token stands for the start of an input.
        self.known_pairs: dict[int, bool] = {}

    def longest_suffix(self, data: bytes) -> int | None:
        """The longest token that ``data`` ends with."""
        for start in range(len(data)):
            if (token := self.ranks.get(data[start:])) is not None:
                return token
        return None

    def step(self, data: bytes) -> tuple[bytes, int | None]:
        """The step that a state and the next byte lead to."""
        state = next(data[i:] for i in range(len(data) + 1) if data[i:] in self.beginnings)
        if len(self.steps) >= REMEMBERED:
            self.steps.clear()
        found = self.steps[data] = state, self.longest_suffix(state)
        return found

    def merge(self, data: bytes) -> list[int]:
        """Encode a short input by repeated merging of its lowest-ranked pair."""
        rank_of, none = self.ranks.get, len(self.ranks)
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank_of(data[i : i + 2], none) for i in range(len(data) - 1)]
        while pairs and (best := min(pairs)) < none:
            i = pairs.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = rank_of(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = rank_of(parts[i] + parts[i + 1], none)
        return [rank_of(p) for p in parts]

    def stable(self, first: int, second: int) -> bool:
        """Whether ``second`` may follow ``first`` (``len(tokens)``: start an input)."""
        if len(self.known_pairs) >= REMEMBERED:
            self.known_pairs.clear()
        before = [first] if first in self.tokens else []
        data = b"".join(self.tokens[t] for t in [*before, second])
        found = self.merge(data) == [*before, second]
        self.known_pairs[first * len(self.tokens) + second] = found
        return found


class PrefixTable:
    """One piece of input with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.states: list[bytes] = []
        self.append(data)

    def keep(self, n: int) -> None:
        """Forget all but the first ``n`` bytes."""
        self.data = self.data[:n]
        del self.last[n:], self.states[n:]

    def append(self, data: bytes) -> None:
        """Add bytes at the end; the entries of all earlier prefixes stay."""
        self.data += data
        self._extend(len(self.data))

    def _extend(self, stop: int) -> None:
        """Find the last tokens of all prefixes up to ``stop`` that have none yet."""
        v, data, last, states = self.vocabulary, self.data, self.last, self.states
        n, lengths, shorter, steps, pairs = len(v.tokens), v.lengths, v.shorter, v.steps, v.known_pairs
        state = states[-1] if states else b""
        for end in range(len(last) + 1, stop + 1):
            follow = state + data[end - 1 : end]
            state, token = steps.get(follow) or v.step(follow)
            while token is not None:
                start = end - lengths[token]
                first = last[start - 1] if start else n
                stable = pairs.get(first * n + token)
                if stable or stable is None and v.stable(first, token):
                    break
                token = shorter[token]
            else:
                raise ValueError(f"the vocabulary can't encode the byte {data[end - 1]}")
            last.append(token)
            states.append(state)

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Put ``data`` in place of the bytes from ``start`` to ``stop``.

        Returns how many entries had to be computed again.
        """
        old, old_states, shift = self.last.copy(), self.states.copy(), start + len(data) - stop
        rest = self.data[stop:]
        self.keep(start)
        self.data += data + rest
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            self._extend(end)
            behind = end > start + len(data)
            same = same + 1 if behind and self.last[-1] == old[end - shift - 1] else 0
            if same >= self.vocabulary.longest:
                self.last += old[end - shift :]
                self.states += old_states[end - shift :]
                return end - start
        return len(self.data) - start

    def tokens(self) -> list[int]:
        """The encoding of the whole input, read from its end."""
        found, end = [], len(self.data)
        last, lengths = self.last, self.vocabulary.lengths
        while end:
            found.append(token := last[end - 1])
            end -= lengths[token]
        return found[::-1]


def groups(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Texts in groups of about ``CHARS_AT_ONCE`` characters; null becomes empty."""
    waiting, size = [], 0
    for text in texts:
        waiting.append(text or "")
        size += len(waiting[-1])
        if size >= CHARS_AT_ONCE:
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting


class Encoder:
    """Encodes texts piece by piece and remembers the pieces it has met."""

    def __init__(self, rank_file: bytes, pattern: str):
        self.vocabulary = Vocabulary(rank_file)
        self.split = regex.compile(pattern).findall
        self.split_ascii = re.compile(ASCII_PATTERN, re.ASCII).findall if pattern == SPLIT_PATTERN else self.split
        #: Encoded pieces.  When they are many, they become the earlier ones, from which
        #: those that are met again come back; the others are forgotten.
        self.known: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def learn(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Encode pieces in sorted order: each keeps the prefix it shares with the last."""
        table, found = PrefixTable(self.vocabulary), {}
        for piece in sorted(pieces):
            data, old = piece.encode(), table.data
            shared, most = 0, min(len(data), len(old))
            while shared < most and data[shared] == old[shared]:
                shared += 1
            table.keep(shared)
            table.append(data[shared:])
            found[piece] = array("i", table.tokens()).tobytes()
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text, as 32-bit integers one after the other."""
        split = [self.split_ascii(t) if t.isascii() else self.split(t) for t in texts]
        new = set(filterfalse(self.known.__contains__, chain.from_iterable(split)))
        if len(self.known) + len(new) > PIECES // 2:
            self.earlier, self.known = self.known, {}
            new = set(chain.from_iterable(split))
        again = {piece: self.earlier[piece] for piece in new.intersection(self.earlier)}
        self.known |= again
        self.known |= self.learn(new.difference(again))
        return [b"".join(map(self.known.__getitem__, pieces)) for pieces in split]

    def encode_stream(self, texts: Iterable[str | None]) -> Iterable[list[int]]:
        """Token ids of each text, with about ``CHARS_AT_ONCE`` characters in memory."""
        return (memoryview(ids).cast("i").tolist() for group in groups(texts) for ids in self.encode(group))

    def decode(self, ids: Iterable[int] | None) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids or ()))


@lru_cache(maxsize=2)
def encoder(rank_file: bytes, pattern: str) -> Encoder:
    """One Encoder for each Python worker and vocabulary."""
    return Encoder(rank_file, pattern)


def read_rank_file(path: str | None = None) -> bytes:
    """A rank file's content; by default the 50 thousand tokens in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return f.read()


def as_lists(found: Iterable[bytes]) -> pa.ListArray:
    """Encoded texts as one Arrow array of lists."""
    found = list(found)
    ends = np.cumsum([0, *map(len, found)]) // 4
    return pa.ListArray.from_arrays(ends.astype("i4"), np.frombuffer(b"".join(found), "i4"))


def encode(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of each text, as an array of integers.

    Null and empty texts give an empty array.  Strings that look like special
    tokens are encoded as ordinary text.
    """

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        e = encoder(rank_file, pattern)
        return as_lists(chain.from_iterable(map(e.encode, groups(t.as_py() for t in texts))))

    # Spark would merge a deterministic function into each later use of its result,
    # and so encode several times.
    return ids.asNondeterministic()(text)


def decode(ids: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that token ids stand for; no bytes for a null or empty array."""

    @F.arrow_udf("binary")
    def data(rows: pa.Array) -> pa.Array:
        e = encoder(rank_file, pattern)
        known = (r.values.to_numpy().tolist() if r.is_valid else None for r in rows)
        return pa.array(map(e.decode, known), pa.binary())

    return data(ids)


def encode_and_decode(docs: DataFrame, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each text, and ``data``, their bytes, in place of ``text``.

    The same Python worker does both, and hands its rows on in small groups, so that neither
    it nor Spark holds the ids of many texts at once.
    """
    others = docs.drop("text")
    added = [StructField("ids", ArrayType(IntegerType())), StructField("data", BinaryType())]
    schema = StructType(others.schema.fields + added)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = encoder(rank_file, pattern)
        for batch in batches:
            start, kept = 0, batch.drop_columns(["text"])
            for group in groups(t.as_py() for t in batch.column("text")):
                ids = e.encode(group)
                data = pa.array((e.decode(memoryview(i).cast("i")) for i in ids), pa.binary())
                columns = kept.slice(start, len(group)).columns
                yield pa.RecordBatch.from_arrays([*columns, as_lists(ids), data], schema.names)
                start += len(group)

    return docs.select(*others.columns, "text").mapInArrow(rows, schema)
